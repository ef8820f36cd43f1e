"""Quality rules: plain counts within a document, and lines that many documents of a host repeat.

Lines are compared after folding case and white space, by hash. A line found in
more than a set share of the different texts of one host is boilerplate of that
host, whatever the host's size. Exact copies of a text count as one, so a page that was fetched many times
is not taken for boilerplate. Such lines are removed, and a document that keeps
too little of its text is rejected. All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NO_BLANK = r"[^\x20\x09-\x0D]"
NO_SYMBOLS = r"[^#*$%&|<>]+"
#: Room for a window's place beside the top bits of its hash.
PLACE_BITS = 24
FEWEST_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MOST_REPEATED = 50
#: A line in more than this share of a host's texts is boilerplate.
MOST_SHARE = 0.05
#: A line in fewer texts is never boilerplate, however small the host.
LEAST_TEXTS = 5
#: Least share of its characters that a document must keep.
LEAST_KEPT = 0.3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``_repeated``: words in windows of three that occur twice or more, from ``_windows``, their hashes in order.

    Hashes and places are sorted together in one number each to find windows that
    may have an equal; only those are then compared by their whole hashes. Each
    step is a column of its own, so that it is computed once.
    """
    place = (1 << PLACE_BITS) - 1
    fits = F.size("_windows") <= place
    packed = F.sort_array(F.transform("_windows", lambda h, i: h.bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long"))))
    df = df.withColumn("_packed", F.when(fits, packed).otherwise(F.array().cast("array<bigint>")))
    top = lambda x: F.shiftright(x, PLACE_BITS)
    near = lambda i: F.get("_packed", i)
    alike = F.filter(
        "_packed", lambda x, i: F.coalesce(top(x) == top(near(i - 1)), F.lit(False)) | F.coalesce(top(x) == top(near(i + 1)), F.lit(False))
    )
    at = F.when(fits, F.transform(alike, lambda x: x.bitwiseAND(F.lit(place)).cast("int"))).otherwise(F.sequence(F.lit(0), F.size("_windows") - 1))
    df = df.withColumn("_at", at)
    df = df.withColumn("_placed", F.sort_array(F.transform("_at", lambda i: F.struct(F.get("_windows", i).alias("h"), i.alias("i")))))
    same = lambda x, i: F.coalesce(x["h"] == F.get("_placed", i)["h"], F.lit(False))
    df = df.withColumn("_at", F.sort_array(F.transform(F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
    gained = F.transform("_at", lambda x, i: F.least(F.coalesce(F.get("_at", i + 1) - x, F.lit(3)), F.lit(3)))
    return df.withColumn("_repeated", F.aggregate(gained, F.lit(0), lambda total, x: total + x))


def count_in_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``counts`` of each text's plain counts; a NULL text has none of anything."""
    own = F.coalesce(docs[text], F.lit(""))
    split = docs.select(*[docs[c] for c in docs.columns if c != "counts"], own.alias("_own"), _words(own).alias("_words"))
    hashed = split.select(
        "*",
        F.when(
            F.size("_words") >= 3,
            # The last two have no third word; they are cut off.
            F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))), 1, F.size("_words") - 2),
        ).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
        F.filter(F.split("_own", "\n"), lambda x: x.rlike(NO_BLANK)).alias("_lines"),
    )
    length = lambda c: F.length(c).cast("long")
    return _with_repeated_words(hashed).select(
        *hashed.columns,
        F.struct(
            F.size("_words").cast("long").alias("n_words"),
            length(F.array_join("_words", "")).alias("word_chars"),
            length(F.regexp_replace("_own", NO_SYMBOLS, "")).alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.col("_repeated").cast("long").alias("n_repeat_words"),
        ).alias("counts"),
    ).drop("_own", "_words", "_windows", "_lines")


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))))


def frequent_lines(docs: DataFrame, text: str = "text", host: str = "source", most: float = MOST_SHARE, least: int = LEAST_TEXTS) -> DataFrame:
    """Lines by ``host`` and ``line`` (a hash) in more than the share ``most`` of that host's different texts, and in ``least`` or more."""
    copies = docs.where(docs[text].isNotNull()).select(docs[host].alias("of"), F.xxhash64(docs[text]).alias("copy"))
    sizes = copies.distinct().groupBy("of").agg(F.count("*").alias("all_texts"))
    texts = docs.where(docs[text].isNotNull()).select(
        docs[host].alias("host"), F.xxhash64(docs[text]).alias("copy"), F.explode(F.split(docs[text], "\n")).alias("line")
    )
    lines = texts.where(F.col("line").rlike(NO_BLANK)).select("host", line_hash(F.col("line")).alias("line"), "copy")
    counted = lines.distinct().groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") >= least)
    met = counted.join(sizes, counted["host"].eqNullSafe(sizes["of"]))
    return met.where(F.col("texts") > most * F.col("all_texts")).select("host", "line", "texts")


def judge_documents(
    docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id",
    most: float = MOST_SHARE, least_kept: float = LEAST_KEPT,
) -> DataFrame:
    """``docs`` with the columns ``counts``, ``base_failed``, ``clean_text``, ``lost_chars`` and ``kept``.

    ``base_failed`` marks texts of few or much repeated words. ``clean_text`` is
    the text without the lines frequent at the host, and ``lost_chars`` how many
    characters shorter it is, line breaks included; ``kept`` is false if the base
    failed or too small a share of the text is left. ``key`` identifies a row;
    rows that share a key and a host lose the same lines. A NULL host is a host of
    its own, a NULL text stays NULL. Columns of the same names are replaced.
    """
    added = ("counts", "base_failed", "clean_text", "lost_chars", "kept")
    docs = docs.select(*[docs[c] for c in docs.columns if c not in added])
    own = docs.where(docs[text].isNotNull()).select(
        docs[key].alias("key"), docs[host].alias("host"), F.explode(F.split(docs[text], "\n")).alias("line")
    )
    lines = own.select("key", "host", line_hash(F.col("line")).alias("line"))
    frequent = frequent_lines(docs, text, host, most).select(F.col("host").alias("at"), F.col("line").alias("frequent"))
    lost = (
        lines.join(frequent, lines["host"].eqNullSafe(frequent["at"]) & (lines["line"] == frequent["frequent"]), "left_semi")
        .groupBy("key", "host").agg(F.collect_set("line").alias("_frequent"))
    )
    counted = count_in_documents(docs, text)
    joined = counted.join(lost, counted[key].eqNullSafe(lost["key"]) & counted[host].eqNullSafe(lost["host"]), "left")
    left = F.array_join(F.filter(F.split(counted[text], "\n"), lambda x: ~F.array_contains("_frequent", line_hash(x))), "\n")
    clean = joined.select(*[counted[c] for c in counted.columns], F.when(F.col("_frequent").isNull(), counted[text]).otherwise(left).alias("clean_text"))
    n, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    size = F.length(F.coalesce(clean[text], F.lit("")))
    judged = clean.select(
        "*",
        ((n < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED * n)).alias("base_failed"),
        (size - F.length(F.coalesce("clean_text", F.lit("")))).cast("long").alias("lost_chars"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= (1 - least_kept) * size))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain counts of every document, whether the rules keep it, and its text without boilerplate."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    judged = judge_documents(docs.select("doc_id", "text", "source"))
    return judged.select("doc_id", "counts.*", "base_failed", "kept", "lost_chars", "clean_text")
