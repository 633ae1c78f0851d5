"""Secrets in texts, told from examples by how many owners have them.

Credentials that leak sit in the documents of one owner; those of manuals and tutorials
are copied by many. Every candidate is hashed, the hashes are counted over the whole corpus
by distinct documents and distinct owners, and the counts come back to the places where the
candidates stand. Patterns that name a secret are always reported. Strings that merely look
random are reported if few owners have them. Everything runs as built-in Spark expressions,
and only hashes of candidates are ever written or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.columns import written


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret, and the fewest characters of it that count."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds that name a secret, in the order in which spans of one start are listed.
NAMED = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", r"[0-9a-f]{32,}"),
)
#: Letters of both cases and digits without a gap, as in keys that are written in base 64.
RANDOM = Kind("random", r"(?<![A-Za-z0-9+_])(?=[A-Za-z+_]*[0-9])(?=[0-9a-z+_]*[A-Z])(?=[0-9A-Z+_]*[a-z])[A-Za-z0-9+_]{20,}")
KINDS = (*NAMED, RANDOM)
#: A secret that so many owners have is a copied example.
COPIED_OWNERS = 3

SPAN = "struct<start: int, rank: int, end: int, secret: string>"


def _candidates(text: Column, rank: int) -> Column:
    """Spans of one kind in a text, from left to right, with the hash of each secret.

    The lengths of the matches and of the text between them give the places.
    """
    kind = KINDS[rank]
    whole, secret = (F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(group)) for group in (0, kind.group))
    between = F.split(text, kind.pattern, -1)
    found = F.arrays_zip(whole.alias("whole"), secret.alias("secret"), F.slice(between, 1, F.size(whole)).alias("before"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.sha2(x["secret"].cast("binary"), 256).alias("secret"))
        kept = F.when(F.length(x["secret"]) >= kind.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(kind.pattern), spans).otherwise(none)


def _apart(spans: str, others: str) -> Column:
    """Spans that overlap none of the others."""
    return F.filter(spans, lambda x: ~F.exists(others, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source") -> DataFrame:
    """Every row's id with ``secrets``, its spans in order of their start.

    A span has ``kind``, ``start`` and ``end`` (in characters, the end exclusive),
    ``secret`` (SHA-256), ``documents`` and ``owners`` (distinct ones that have the secret)
    and ``copied``. Copied spans of the kind ``random`` are left out, as are those that
    overlap a span of another kind. A null text is empty. A document without an owner is its
    own. Repeated rows come out as often as they went in and count as one document.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.col(owner_column).cast("string").alias("owner"), text.alias("text"))
    found = rows.select("id", "owner", F.concat(*(_candidates(F.col("text"), rank) for rank in range(len(NAMED)))).alias("named"), _candidates(F.col("text"), len(NAMED)).alias("random"))
    spans = F.array_sort(F.concat("named", _apart("random", "named")))
    found = written(found.select("id", "owner", spans.alias("spans")).withColumn("row", F.when(F.size("spans") > 0, F.xxhash64("owner", "spans"))))

    own = F.coalesce(F.concat(F.lit("="), "owner"), F.concat(F.lit("#"), F.coalesce(F.col("id").cast("string"), F.col("row").cast("string"))))
    single = found.filter("row IS NOT NULL").dropDuplicates(["id", "row"]).select("id", "row", own.alias("owner"), F.explode("spans").alias("span"))
    single = single.withColumn("secret", F.col("span.secret"))
    owners = single.select("secret", "owner", "id", "row").groupBy("secret", "owner", F.coalesce("id", "row").alias("document")).agg(F.lit(1).alias("one"))
    owners = owners.groupBy("secret", "owner").agg(F.count("*").alias("documents")).groupBy("secret").agg(F.sum("documents").alias("documents"), F.count("*").alias("owners"))

    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    copied = F.col("owners") >= COPIED_OWNERS
    judged = single.join(owners, "secret").filter((F.col("span.rank") < len(NAMED)) | ~copied)
    span = F.struct("span.start", "span.rank", "span.end", names[F.col("span.rank")].alias("kind"), "secret", "documents", "owners", copied.alias("copied"))
    judged = judged.groupBy(F.col("id").alias("same_id"), F.col("row").alias("same_row")).agg(F.array_sort(F.collect_list(span)).alias("secrets"))

    out = found.join(judged, F.col("id").eqNullSafe(F.col("same_id")) & (F.col("row") == F.col("same_row")), "left")
    none = F.array().cast(judged.schema["secrets"].dataType)
    return out.select(F.col("id").alias(id_column), F.coalesce("secrets", none).alias("secrets"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of secrets of each kind in every document, where they stand, and how many look live."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    of = lambda test: F.filter("secrets", test)
    count = lambda test: F.size(of(test)).cast("long")
    is_kind = lambda rank: lambda x: x["rank"] == rank
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *(count(is_kind(rank)).alias(f"n_{kind.name}") for rank, kind in enumerate(NAMED)),
        F.sha2(places(of(lambda x: x["rank"] < len(NAMED))).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        count(lambda x: ~x["copied"]).alias("n_live"),
    )
