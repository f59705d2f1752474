r"""Scanning documents for credentials through a trigram index.

Most documents hold no secret, so most regular expressions need not run on them. From each
rule's expression follows which three-character sequences any match must contain. An
inverted index lists the documents of each of these trigrams; intersecting and uniting its
postings leaves the documents that can match, and the expression runs on those alone. A
rule that no trigram is mandatory for (a run of hexadecimal digits) scans every document.

All work is done by Spark SQL functions.
"""

from __future__ import annotations

from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.session import new_work_dir
from threadlens.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``pattern`` count when ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Formats of well-known services.
SERVICE_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("login", r"://[^\s/:@]+:[^\s/:@]+@[A-Za-z0-9]"),
)

#: Alternatives beyond this number are given up as "anything".
_MOST_ALTERNATIVES = 16


def mandatory_strings(pattern: str) -> list[set[str]]:
    """What every match contains: of each set returned, one string at least (in lower case).

    Alternatives and optional characters are spelled out; character classes and
    repetitions end a string.
    """
    needed: list[set[str]] = []

    def spell(items) -> set[str] | None:
        """All texts that a sequence can match, or None when they can't be listed."""
        texts, exact = {""}, True
        for op, value in items:
            if op is kinds.LITERAL:
                options = {chr(value).lower()}
            elif op is kinds.SUBPATTERN:
                options = spell(value[3])
            elif op is kinds.BRANCH:
                depth, spelled, sure = len(needed), [], []
                for branch in value[1]:
                    spelled.append(spell(branch))
                    held = needed[depth:] if spelled[-1] is None else [spelled[-1]]
                    sure.append(max(held, key=lambda texts: min(map(len, texts))))
                    del needed[depth:]  # what one branch needs, others may lack
                options = None if None in spelled else set().union(*spelled)
                if options is None:
                    needed.append(set().union(*sure))
            elif op is kinds.MAX_REPEAT and value[:2] == (0, 1):
                depth = len(needed)
                options = spell(value[2])
                del needed[depth:]  # what is optional isn't needed
                options = options and options | {""}
            else:
                options = None
            longer = options and {a + b for a in texts for b in options}
            if longer and len(longer) <= _MOST_ALTERNATIVES:
                texts = longer
            else:
                needed.append(texts)
                texts, exact = {""}, False
        if exact:
            return texts
        needed.append(texts)
        return None

    if whole := spell(parser.parse(pattern)):
        needed.append(whole)
    return [texts for texts in needed if all(len(text) >= 3 for text in texts)]


def trigrams(text: str) -> list[str]:
    return sorted({text[i : i + 3] for i in range(len(text) - 2)})


def trigram_query(pattern: str, held: Column) -> Column | None:
    """Whether ``held``, a document's indexed trigrams, allows a match; None if any document may."""
    query = None
    for texts in mandatory_strings(pattern):
        either = F.lit(False)
        for text in sorted(texts):
            either = either | (F.size(F.array_except(F.lit(trigrams(text)), held)) == 0)
        query = either if query is None else query & either
    return query


def build_index(documents: DataFrame, grams: list[str]) -> DataFrame:
    """Postings ``gram, document`` of the given lower-case trigrams, one row each."""
    found = F.filter(F.lit(grams), lambda gram: F.contains("lowered", gram))
    lowered = documents.select("document", F.lower("text").alias("lowered"))
    return lowered.select("document", F.explode(found).alias("gram")).select("gram", "document")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``document, kinds``: the rules whose trigrams a document has, where there are any."""
    held = index.groupBy("document").agg(F.collect_set("gram").alias("grams"))
    queries = [(rule.kind, trigram_query(rule.pattern, F.col("grams"))) for rule in rules]
    fits = F.array_compact(F.array(*[F.when(query, F.lit(kind)) for kind, query in queries if query is not None]))
    return held.select("document", fits.alias("kinds")).where(F.size("kinds") > 0)


_SPANS = "array<struct<start:int,rank:int,stop:int>>"


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Start and end, in code points, of a rule's matches from left to right without overlap."""
    none = F.array().cast(_SPANS)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    found = F.zip_with(whole, part, lambda a, b: F.struct(F.length(a).alias("length"), F.length(b).alias("part")))
    steps = F.zip_with(F.split(text, rule.pattern, -1), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def walk(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["gap"]
        stop = start + F.coalesce(step["match"]["length"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"))).cast(_SPANS)
        kept = F.when(step["match"]["part"] >= rule.least, F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct(stop.alias("at"), kept.alias("spans"))

    listed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), walk, lambda seen: seen["spans"])
    return F.when(F.size(whole) > 0, listed).otherwise(none)


def scan(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """``doc_id, found`` for each row: its spans (``start, rank, stop``) in order of start, then rule.

    ``rank`` is the rule's place in ``rules``. A null text is an empty one and has no spans.
    Repeated rows are reported each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Rows that share a hash become candidates together, which costs a scan and no result.
    texts = texts.withColumn("document", F.xxhash64("doc_id", "text"))
    needed = {rule.kind: mandatory_strings(rule.pattern) for rule in rules}
    grams = sorted({gram for sets in needed.values() for texts_ in sets for text in texts_ for gram in trigrams(text)})
    path = new_work_dir(spark, "trigrams")
    build_index(texts, grams).write.parquet(path)
    chosen = texts.join(candidates(spark.read.parquet(path), rules), "document", "left")
    found = [
        F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule, rank)) if needed[rule.kind] else spans(F.col("text"), rule, rank)
        for rank, rule in enumerate(rules)
    ]
    return chosen.select("doc_id", F.sort_array(F.flatten(F.array_compact(F.array(*found)))).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts of the base kinds, and all spans as text.

    ``spans`` lists ``kind:start:end``; ``base_sha256`` is the digest of the base kinds' list.
    """
    rules = BASE_RULES + SERVICE_RULES
    names = F.lit([rule.kind for rule in rules])

    def listed(found: Column) -> Column:
        text = F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["stop"].cast("string")))
        return F.array_join(text, ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")

    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    return scan(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *[count(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
