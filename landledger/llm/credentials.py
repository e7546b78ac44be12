"""Search for credentials in document texts through a trigram index.

Each rule is a regular expression.  A Boolean trigram query is derived from it
(:mod:`landledger.llm.trigrams`), the postings of those trigrams are intersected, and only the
candidates are searched with the expression itself.  Rules without a mandatory trigram, such
as long hexadecimal runs, search every text.

A finding is a span of the text in code points, its end exclusive.  Findings of one rule do
not overlap, those of different rules may.  A null or empty text has none; rows that repeat an
identifier and text share their findings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.llm.columns import attach, sha256_of_list, text_key
from landledger.llm.trigrams import Query, trigram_query
from landledger.session import staged
from landledger.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a credential when its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: A private key runs to its END line or, without one, to the end of its base64 block.  The repeats
#: never give back what they took: that keeps keys of any length from filling the stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:(?!-----(?:BEGIN|END) )[\s\S])*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"
    r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:[ \t\r]*+(?:\n|\\n)?+[ \t]*+[A-Za-z0-9+/]++(?:={1,2}|(?=[ \t\r]*(?:\n|$))))?+)"
)
#: Formats with a fixed prefix, as their issuers document them.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("login_url", r"://[^\s/:@]*+:[^\s/:@]++@"),
)
RULES = BASE_RULES + MORE_RULES


def postings(docs: DataFrame, grams: list[str], keys: list[str], text: str = "text") -> DataFrame:
    """The inverted index for ``grams``: one row per trigram and text that holds it, in either case."""
    body = F.lower(F.col(text))
    held = F.filter(
        F.array(*[F.when(F.contains(F.col("_body"), F.lit(g)), F.lit(g)) for g in grams]), lambda g: g.isNotNull()
    )
    texts = docs.select(*keys, body.alias("_body")).select(*keys, held.alias("held"))
    # The outer form keeps Spark from searching every text twice to leave out empty arrays.
    return texts.select(*keys, F.explode_outer("held").alias("gram")).where(F.col("gram").isNotNull())


def candidates(index: DataFrame, queries: dict[str, Query], keys: list[str]) -> DataFrame:
    """``keys`` and the ``kinds`` of the rules whose trigram query a text meets."""

    def meets(query: Query) -> Column:
        found = F.lit(True)
        for clause in query:
            any_of = F.lit(False)
            for grams in clause:
                every = F.array(*[F.lit(g) for g in sorted(grams)])
                any_of = any_of | (F.size(F.array_except(every, F.col("grams"))) == 0)
            found = found & any_of
        return found

    kinds = F.array_compact(F.array(*[F.when(meets(q), F.lit(kind)) for kind, q in queries.items()]))
    return (
        index.groupBy(*keys)
        .agg(F.collect_set("gram").alias("grams"))
        .select(*keys, kinds.alias("kinds"))
        .where(F.size("kinds") > 0)
    )


def _matches(texts: DataFrame, rule: Rule, keys: list[str], text: str) -> DataFrame:
    """The spans of one rule: the pieces between its matches give their places."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("secret"),
    )
    so_far = Window.partitionBy("_row").orderBy("_place")
    return (
        texts.where(F.col(text).rlike(rule.pattern))
        .select(*keys, F.monotonically_increasing_id().alias("_row"), parts.alias("_parts"))
        .select(*keys, "_row", F.posexplode("_parts").alias("_place", "_part"))
        .select(*keys, "_row", "_place", "_part.gap", "_part.size", "_part.secret")
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far))
        .where(F.col("secret") >= rule.least)
        .select(*keys, F.lit(rule.kind).alias("kind"), (F.col("end") - F.col("size")).alias("start"), "end")
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per finding: ``doc``, ``text_key``, ``kind``, ``start`` and ``end``."""
    keys = [doc, "text_key"]
    texts = docs.select(doc, text, text_key(F.col(text)).alias("text_key")).where(F.col(text).isNotNull())
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    grams = sorted({g for query in queries.values() for clause in query for option in clause for g in option})
    found = None
    if queries:
        likely = candidates(postings(texts, grams, keys, text), queries, keys)
        # Candidates are few; written once, they serve every rule.
        texts_found = staged(
            texts.join(likely.withColumnsRenamed({k: f"_{k}" for k in keys}), _equal(keys)).select(*keys, text, "kinds"),
            "secrets",
        )
    for rule in rules:
        pool = texts_found.where(F.array_contains("kinds", rule.kind)) if rule.kind in queries else texts
        spans = _matches(pool, rule, keys, text)
        found = spans if found is None else found.unionByName(spans)
    return found.distinct()


def _equal(keys: list[str]) -> Column:
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return condition


def redact(docs: DataFrame, doc: str = "doc_id", text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mask``, overlapping ones by one.

    Other columns stay as they are.
    """
    before = Window.partitionBy(doc, "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        find_secrets(docs, RULES, doc, text)
        .withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy(doc, "text_key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "done"))).alias("cuts"), F.max("end").alias("last"))
    )

    def piece(cut: Column) -> Column:
        """The text since the last finding and the mask; nothing inside an overlap."""
        kept = F.substring(F.col(text), cut["done"] + 1, cut["start"] - cut["done"])
        return F.when(cut["start"] >= cut["done"], F.concat(kept, F.lit(mask))).otherwise(F.lit(""))

    rest = F.substring(F.col(text), F.col("last") + 1, F.length(text))
    masked = F.concat(F.array_join(F.transform("cuts", piece), ""), rest)
    keyed = docs.select(doc, text, text_key(F.col(text)).alias("text_key"), F.struct("*").alias("row"))
    new = F.when(F.col("cuts").isNull(), F.col(text)).otherwise(masked)
    return attach(keyed, cuts, doc, "text_key").select(F.col("row").withField(text, new).alias("row")).select("row.*")


def secret_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of findings per basic kind and all their places."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    order = F.array_position(F.array(*[F.lit(r.kind) for r in RULES]), F.col("kind")).alias("rank")
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    base = F.col("kind").isin([r.kind for r in BASE_RULES])

    def listed(which: Column) -> Column:
        spans = F.array_sort(F.collect_list(F.when(which, F.struct("start", order, label))))
        return F.transform(spans, lambda s: s["label"])

    counts = [F.count_if(F.col("kind") == r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    found = (
        find_secrets(docs)
        .groupBy("doc_id", "text_key")
        .agg(*counts, listed(base).alias("base"), listed(F.lit(True)).alias("every"))
    )
    none = F.array().cast("array<string>")
    return attach(docs.select("doc_id", text_key(F.col("text")).alias("text_key")), found, "doc_id", "text_key").select(
        "doc_id",
        *[F.coalesce(f"n_{r.kind}", F.lit(0)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        sha256_of_list(F.coalesce("base", none)).alias("base_sha256"),
        F.array_join(F.coalesce("every", none), ",").alias("spans"),
    )
