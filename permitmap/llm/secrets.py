"""Secret scans over an inverted index of trigrams.

Each rule is a regular expression, from which a Boolean trigram query is derived that
every match satisfies. The index holds, for the trigrams the rules ask about, which
documents contain them in either case; intersecting its postings leaves the documents
worth searching, and only those are searched with the expression. A rule without
mandatory trigrams searches every document. Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.texts import load, stored, unused

# Stands for text that a pattern leaves open.
GAP = "\0"
# Alternatives followed up in a pattern; a part that would make more counts as open.
MOST_ALTERNATIVES = 64
CHARACTER_CLASS = re.compile(r"\[\^?(?:\\[^Qc]|[^]\[\\&])+\]")
OPEN_ESCAPE = re.compile("x[0-9a-fA-F]{2}|[dDwWsSbB]")
QUANTIFIER = re.compile(r"(?:([?*+])|\{(\d+)(?:,\d*)?\})[?+]?")


def required_words(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of literals of three characters or more; every match of
    ``pattern`` contains all literals of one of them, in either case.

    Empty if a match needs no literal, or if the pattern has syntax that is not followed
    here (look-around, back references, flags other than a leading ``(?i)``).
    """
    at = 4 if pattern.startswith("(?i)") else 0

    def atom() -> list[str]:
        nonlocal at
        char, at = pattern[at], at + 1
        if char == "(":
            if pattern.startswith("?", at):
                if not pattern.startswith("?:", at):
                    raise ValueError(pattern)
                at += 2
            inside = choice()
            if not pattern.startswith(")", at):
                raise ValueError(pattern)
            at += 1
            return inside
        if char == "[":
            found = CHARACTER_CLASS.match(pattern, at - 1)
            if not found:
                raise ValueError(pattern)
            at = found.end()
            return [GAP]
        if char == "\\":
            if found := OPEN_ESCAPE.match(pattern, at):
                at = found.end()
                return [GAP]
            char, at = pattern[at:at + 1], at + 1
            if not char.isascii() or char.isalnum() or not char:
                raise ValueError(pattern)
            return [char]
        if char in "?*+{":
            raise ValueError(pattern)
        return [GAP if char in ".^$" or not char.isascii() else char.lower()]

    def choice() -> list[str]:
        nonlocal at
        done, texts = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, texts, at = done + texts, [""], at + 1
                continue
            part = atom()
            if found := QUANTIFIER.match(pattern, at):
                at = found.end()
                part = [GAP] if found[1] in ("?", "*") or found[2] and not int(found[2]) else [p + GAP for p in part]
            if len(texts) * len(part) > MOST_ALTERNATIVES:
                part = [GAP]
            texts = [t + p for t in texts for p in part]
        return done + texts

    try:
        texts = choice()
    except ValueError:
        return []
    words = [[w for w in t.split(GAP) if len(w) > 2] for t in texts]
    return words if at == len(pattern) and all(words) else []


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.

    ``pattern`` is matched from left to right without overlaps; a match counts if
    its ``group`` has ``least`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    def query(self) -> list[list[str]]:
        """Lists of trigrams; a match contains all trigrams of one list. Empty: no trigram is mandatory."""
        return [sorted({w[i:i + 3] for w in words for i in range(len(w) - 2)}) for words in required_words(self.pattern)]


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]+", 0, 16),
)
REDACTED = "[REDACTED]"


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, key)`` for each of ``trigrams`` that a document of ``docs(key, text)``
    contains in either case."""
    lowered = docs.select("key", F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("text"))
    found = F.filter(F.array(*map(F.lit, trigrams)).cast("array<string>"), lambda t: F.contains(F.col("text"), t))
    return lowered.select("key", F.explode(found).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(key, rules)``: the rules whose trigram query each document satisfies."""
    indexed = [r for r in rules if r.query()]
    sets = postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def holds(rule: SecretRule) -> Column:
        met = F.lit(False)
        for alternative in rule.query():
            wanted = F.array(*map(F.lit, alternative))
            met = met | (F.size(F.array_intersect("held", wanted)) == len(alternative))
        return met

    kinds = F.array_compact(F.array(*[F.when(holds(r), F.lit(r.kind)) for r in indexed]).cast("array<string>"))
    return sets.select("key", kinds.alias("rules")).where(F.size("rules") > 0)


def rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """The rule's matches in a text as ``(begin, rank, kind, until)``, in code points.

    The text is cut behind each match (the last piece has none), so the pieces'
    lengths add up to the matches' ends.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).*?(?:{rule.pattern}|\z)"), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,rank:int,kind:string,until:int>>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        until = state["at"] + F.length(piece)
        match = F.regexp_extract(piece, rule.pattern, 0)
        counted = F.regexp_extract(piece, rule.pattern, rule.group) if rule.group else match
        span = F.struct((until - F.length(match)).alias("begin"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), until.alias("until"))
        return F.struct(until.alias("at"), F.when(F.length(counted) >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.aggregate(pieces, start, step, lambda state: state["found"])


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[SecretRule, ...] = RULES, out: str = "secrets") -> DataFrame:
    """All columns of ``docs`` plus ``out``: the spans of secrets in each text.

    A span is a struct ``(begin, rank, kind, until)`` in code points, ``until`` exclusive;
    spans are sorted by begin, then by the order of the rules. Texts that are null or
    hold no secret have an empty array. A column already called ``out`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != out]
    hashable = [F.col(f"`{c}`") for c, kind in docs.dtypes if c != out and "map<" not in kind]
    key, met = unused(docs, "document_key"), unused(docs, "met_rules")
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(*kept, F.xxhash64(*hashable).alias(key))
    wanted = sorted({t for r in rules for alternative in r.query() for t in alternative})
    postings = stored(trigram_postings(keyed.select(F.col(key).alias("key"), whole.alias("text")), wanted), "postings")
    joined = keyed.join(candidates(postings, rules).withColumnsRenamed({"key": key, "rules": met}), key, "left")
    none = F.array().cast("array<struct<begin:int,rank:int,kind:string,until:int>>")
    spans = [F.when(F.array_contains(met, r.kind) if r.query() else F.regexp_like(whole, F.lit(r.pattern)), rule_spans(whole, r, i)).otherwise(none)
             for i, r in enumerate(rules)]
    return joined.select(*kept, F.array_sort(F.concat(*[F.coalesce(s, none) for s in spans])).alias(out))


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``[REDACTED]``; other text is kept as it is.

    Overlapping spans are replaced together. Null texts stay null.
    """
    held = unused(docs, "held_secrets")
    found = find_secrets(docs, text, rules, held)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), state["at"] + 1, F.greatest(span["begin"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["until"]).alias("at"),
                        F.concat(state["text"], gap, F.when(span["begin"] >= state["at"], F.lit(REDACTED)).otherwise("")).alias("text"))

    clean = F.aggregate(held, start, step, lambda s: F.concat(s["text"], F.substring(F.col(text), s["at"] + 1, F.length(text))))
    return found.select(*[F.when(F.size(held) > 0, clean).otherwise(F.col(c)).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(load(spark, location, "documents").select("doc_id", "text"))
    spans = F.concat_ws(",", F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["begin"], s["until"])))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
