"""Secret scanning with linking of credential parts.

Passwords, keys and tokens in telling places are found by pattern and always
reported. Other parts of a credential, such as an account name, the address of a
service or a random-looking word, mean little alone. These weak candidates are
reported only if a part that completes them lies nearby in the same text: an
interval join on buckets of places brings the parts together. A weak candidate
is kept or dropped as a whole, so no pairs are formed. All steps are built-in
functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.spans import replace_spans

#: Parts of one credential begin at most so many characters apart.
REACH = 200


@dataclass(frozen=True)
class Kind:
    """What a pattern finds: an ``access`` name, a ``secret`` or an ``endpoint``; weak kinds need a partner."""

    name: str
    part: str
    pattern: str
    weak: bool = False
    group: int = 0
    least: int = 0


#: A random-looking word of letters and digits.
_PLAIN_KEY = r"\b(?=[A-Za-z]*+[0-9])(?=[0-9a-z]*+[A-Z])(?=[0-9A-Z]*+[a-z])[A-Za-z0-9]{20,}+\b"
#: The same with the other characters of Base64, and = only as its padding, since it also stands before keys.
#: The path of an address looks alike and is left to the plain form; its parameters and passwords are not.
_KEY = (
    r"(?<![A-Za-z0-9+/_-])(?!//)(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-z+/_-]*+[A-Z])(?=[0-9A-Z+/_-]*+[a-z])"
    r"""(?<!://[^\s"'<>?=:]{0,200})[A-Za-z0-9+/_-]{20,}+={0,2}+"""
)

KINDS = (
    Kind("assign", "secret", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=12),
    Kind("access", "access", r"AKIA[A-Z0-9]+", least=18),
    Kind("hex", "secret", r"[0-9a-f]{16,}+"),
    Kind("login", "access", r"""\b(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}+""", weak=True),
    Kind("endpoint", "endpoint", r"""\b(?:https?|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]{4,}+""", weak=True),
    Kind("opaque", "secret", f"{_KEY}|{_PLAIN_KEY}", weak=True),
)

_HITS = "array<struct<kind:int,nth:int,gap:int,size:int,found:boolean>>"


def _hits(text: Column, number: int, kind: Kind) -> Column:
    """Every match in order, with the length of the text since the one before."""
    cut = F.arrays_zip(F.split(text, kind.pattern).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit"))
    long_enough = lambda hit: F.length(F.regexp_extract(hit, kind.pattern, kind.group)) >= kind.least if kind.least else F.lit(True)
    hits = F.transform(
        F.filter(cut, lambda x: x["hit"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(number).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("size"), long_enough(x["hit"]).alias("found")
        ),
    )
    return F.when(text.rlike(kind.pattern), hits).otherwise(F.array()).cast(_HITS)


def candidates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """All matches of all kinds, once for each distinct text of a key: ``key``, ``copy`` (a hash), ``kind``, ``start``, ``end``."""
    own = docs.where(docs[text].isNotNull()).select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("copy"), docs[text].alias("text"))
    hits = own.select("key", "copy", F.explode(F.concat(*[_hits(own["text"], n, k) for n, k in enumerate(KINDS)])).alias("hit"))
    placed = hits.select("key", "copy", "hit.*").dropDuplicates(["key", "copy", "kind", "nth"])
    so_far = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("key", "copy", "kind").orderBy("nth"))
    return placed.withColumn("end", so_far).where("found").select("key", "copy", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def linked(found: DataFrame, reach: int = REACH) -> DataFrame:
    """The strong candidates, and the weak ones near a part that completes them.

    An access name and an endpoint need a secret; a weak secret needs one of the
    other two. Places are dealt into buckets as long as the reach, so a partner
    lies in the same bucket or a neighbouring one.
    """
    of = lambda test: [n for n, k in enumerate(KINDS) if test(k)]
    weak = found.where(F.col("kind").isin(of(lambda k: k.weak))).withColumn("bucket", F.floor(F.col("start") / reach))
    others = found.select(
        *[F.col(c).alias(f"other_{c}") for c in ("key", "copy", "kind", "start")],
        F.explode(F.array(*[F.floor(F.col("start") / reach) + d for d in (-1, 0, 1)])).alias("other_bucket"),
    )
    secret = F.col("kind").isin(of(lambda k: k.part == "secret"))
    other_secret = F.col("other_kind").isin(of(lambda k: k.part == "secret"))
    near = (
        weak["key"].eqNullSafe(others["other_key"])
        & (weak["copy"] == others["other_copy"])
        & (weak["bucket"] == others["other_bucket"])
        & (F.abs(weak["start"] - others["other_start"]) <= reach)
        & (secret != other_secret)
    )
    return found.where(F.col("kind").isin(of(lambda k: not k.weak))).unionByName(weak.join(others, near, "left_semi").drop("bucket"))


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", reach: int = REACH) -> DataFrame:
    """``docs`` with ``secrets``: an array of structs ``start``, ``kind`` (a place in KINDS) and ``end``, in order.

    Places are in characters. Spans of different kinds may overlap. NULL, empty
    and harmless texts get an empty array. Rows that share key and text get the
    same spans. A column named ``secrets`` is replaced.
    """
    docs = docs.select(*[docs[c] for c in docs.columns if c != "secrets"])
    spans = (
        linked(candidates(docs, text, key), reach)
        .groupBy("key", "copy")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("secrets"))
    )
    # The hash is worked out before the join, so that texts travel only if they are asked for.
    # No column of the input has so long a name.
    hashed = "_" * (1 + max(map(len, docs.columns)))
    own = docs.select(*[docs[c] for c in docs.columns], F.xxhash64(docs[text]).alias(hashed))
    joined = own.join(spans, own[key].eqNullSafe(spans["key"]) & (own[hashed] == spans["copy"]), "left")
    return joined.select(
        *[own[c] for c in docs.columns], F.coalesce("secrets", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("secrets")
    )


def redact_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", by: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced; overlapping ones together."""
    found = find_secrets(docs, text, key)
    span = lambda a, b: F.array(F.struct(a.alias("start"), b.alias("end")))
    merged = F.aggregate(
        "secrets",
        F.array().cast("array<struct<start:bigint,end:bigint>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (x["start"] <= F.get(done, F.size(done) - 1)["end"]),
            F.concat(
                F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))),
                span(F.get(done, F.size(done) - 1)["start"], F.greatest(F.get(done, F.size(done) - 1)["end"], x["end"])),
            ),
        ).otherwise(F.concat(done, span(x["start"], x["end"]))),
    )
    marked = found.withColumn("secrets", merged)
    return marked.select(*[(replace_spans(marked[text], marked["secrets"], by) if c == text else marked[c]).alias(c) for c in docs.columns])


def report_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many secrets of each strong kind it holds, and where all spans lie."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(docs.select("doc_id", "text"))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    strong = len([k for k in KINDS if not k.weak])
    count = lambda n: F.size(F.filter("secrets", lambda x: x["kind"] == n)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *[count(n).alias(f"n_{KINDS[n].name}") for n in range(strong)],
        F.sha2(joined(F.filter("secrets", lambda x: x["kind"] < strong)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
