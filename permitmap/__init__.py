"""permitmap: Spark jobs that turn water-permit, station and well records into
map-ready point layers and audit the quality of their coordinates.

Subpackages
-----------
sources    declared input schemas, table loading, snapshot publishing, layouts
functions  column-expression builders (coordinates, projection, decoding, geometry)
operators  DataFrame -> DataFrame transforms (cleansing, joins, quality, lineage)
plans      end-to-end jobs: layer refreshes, diagnostics, reports
streaming  incremental (Structured Streaming) variants of the jobs
"""

__version__ = "0.1.0"
