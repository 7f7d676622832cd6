"""Document fingerprints by consistent weighted sampling.

A document is a bag of words weighted by their counts.  For each of a fixed
number of samples every (word, weight) draws from gamma variables that depend
on the word alone, and the smallest draw wins.  Two documents draw the same
winner with the probability of their generalised Jaccard similarity: the sum of
the smaller weights over the sum of the larger ones.

Everything is DataFrame expressions: one row per distinct word of a document,
and one minimum per sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.llm.ranges import quantile_borders, range_number

SAMPLES = 64
WORD_BUCKETS = 1 << 14  # words share the variables of their bucket, but not its winners
TAG_BITS = 20  # of a winner, which tell words and weights apart


def sampling_table(spark: SparkSession, samples: int = SAMPLES) -> DataFrame:
    """Per word bucket and sample: r, 1 / r, ln c and the shift b, with r and c
    from the gamma distribution of shape 2 and b uniform, and the finished draw
    of a word that occurs once, as most do.  The table holds
    WORD_BUCKETS x samples x 5 numbers whatever the data."""
    def uniform(k: Column, draw: int) -> Column:
        return (F.shiftrightunsigned(F.xxhash64("bucket", k, F.lit(draw)), 11) + 0.5) / float(1 << 53)

    def gamma(k: Column, draw: int) -> Column:
        return -F.log(uniform(k, draw)) - F.log(uniform(k, draw + 1))

    ks = F.sequence(F.lit(1), F.lit(samples))
    return spark.range(WORD_BUCKETS).select(F.col("id").cast("int").alias("bucket")).select(
        "bucket",
        F.transform(ks, lambda k: gamma(k, 1)).alias("r"),
        F.transform(ks, lambda k: 1 / gamma(k, 1)).alias("inverse"),
        F.transform(ks, lambda k: F.log(gamma(k, 3))).alias("log_c"),
        F.transform(ks, lambda k: uniform(k, 5)).alias("shift"), F.lit(0.0).alias("log_weight"),
    ).withColumn("alone", F.array(*(_sample(k) for k in range(samples)))).drop("log_weight")


def _sample(k: int) -> Column:
    """The draw of sample k and its weight's step as one sortable number: the
    size of the draw is in the upper bits, the step in the lower ones."""
    shift = F.col("shift")[k]
    step = F.floor(F.col("log_weight") * F.col("inverse")[k] + shift)
    draw = F.col("log_c")[k] - F.col("r")[k] * (step - shift + 1)
    return F.shiftleft((draw * float(1 << 30)).cast("long"), TAG_BITS).bitwiseOR(step.cast("long").bitwiseAND(63))


def sample_words(texts: DataFrame, keys: list[str], text_col: str, samples: int = SAMPLES) -> DataFrame:
    """The winners of each text: ``keys`` and an array ``winners``.  ``keys``
    name one text; input partitioned by some of them is not shuffled.

    A winner's lower bits come from the word's own hash and the step, so words
    of one bucket tie in size but are different winners."""
    words = texts.select(*keys, F.explode(F.split(text_col, r"\s+")).alias("word"))
    weights = (
        words.select(*keys, F.xxhash64("word").alias("word"))
        .groupBy(*keys, "word").agg(F.log(F.count(F.lit(1))).alias("log_weight"))
        .withColumn("bucket", F.pmod("word", F.lit(WORD_BUCKETS)).cast("int"))
        .withColumn("tag", F.shiftrightunsigned("word", 64 - TAG_BITS))
    )
    drawn = weights.join(F.broadcast(sampling_table(texts.sparkSession, samples)), "bucket")
    # The step is xored into the tag; a word that occurs once has step 0.
    smallest = [F.min(F.when(F.col("log_weight") == 0, F.col("alone")[k]).otherwise(_sample(k)).bitwiseXOR(F.col("tag")))
                .alias(f"s{k}") for k in range(samples)]
    return drawn.groupBy(*keys).agg(*smallest).select(*keys, F.array(*(f"s{k}" for k in range(samples))).alias("winners"))


def likeness(a: str, b: str) -> Column:
    """The share of samples in which two documents have the same winner: an
    estimate of their generalised Jaccard similarity."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.size(a)


def as_text(winners: str) -> Column:
    """A fingerprint as text: five hexadecimal digits per sample."""
    return F.array_join(F.transform(winners, lambda w: F.lpad(F.lower(F.hex(w.bitwiseAND(F.lit((1 << TAG_BITS) - 1)))), 5, "0")), "")


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row per (id, text): the id and its fingerprint.  Null texts count as
    empty, and all texts without words are alike; equal texts have equal
    fingerprints; repeated rows give one row; an empty table gives none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.trim(text).alias("text"), F.xxhash64(text).alias("_h"))
    rows = rows.repartition("id", "_h").dropDuplicates(["id", "_h"])
    return sample_words(rows, ["id", "_h"], "text", samples).select(
        F.col("id").alias(id_col), as_text("winners").alias("fingerprint"))


def edit_sensitivity(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """How fingerprints react to edits: each document against itself with its
    second half replaced by the next document's beginning, and against the next.

    Documents follow by doc_id; the last is followed by the first.  They are
    dealt to ranges of ids with about the same number of rows, and each range also gets the first document of the
    next one, so no task sees more than its range and texts move once.  Null
    texts count as empty; null ids come first; repeated rows all stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = quantile_borders(docs, "doc_id", 16 * partitions)
    docs = docs.withColumn("cell", F.coalesce(range_number(F.col("doc_id"), borders), F.lit(0)))
    # At most 16 ranges per partition: a small table whatever the data.
    first = docs.groupBy("cell").agg(F.min("doc_id").alias("first_id"))
    everywhere = Window.orderBy("cell")
    before = first.select("first_id", F.coalesce(F.lag("cell").over(everywhere), F.max("cell").over(
        Window.partitionBy())).alias("before"))
    guests = docs.join(F.broadcast(before), F.col("doc_id") == F.col("first_id")).select(
        "doc_id", "text", F.col("before").alias("cell"), F.lit(True).alias("guest"))
    rows = docs.withColumn("guest", F.lit(False)).union(guests)
    order = Window.partitionBy("cell").orderBy("guest", "doc_id", F.xxhash64("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    rows = rows.withColumn("row", F.row_number().over(order)).withColumn("next", F.lead("text", 1, "").over(order))
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next", F.lit(1), half))
    rows = rows.withColumn("edited", edited)
    both = rows.select("cell", "row", F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.trim("text").alias("text")),
        F.struct(F.lit(1).alias("version"), F.trim("edited").alias("text")))).alias("v"))
    winners = sample_words(both.select("cell", "row", "v.*"), ["cell", "row", "version"], "text", samples)
    pairs = winners.groupBy("cell", "row").agg(
        F.max(F.when(F.col("version") == 0, F.col("winners"))).alias("own"),
        F.max(F.when(F.col("version") == 1, F.col("winners"))).alias("edited"))
    compared = pairs.withColumn("next", F.lead("own").over(Window.partitionBy("cell").orderBy("row"))).select(
        "cell", "row", as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"))
    facts = rows.where(~F.col("guest")).select(
        "cell", "row", "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"))
    return facts.join(compared, ["cell", "row"]).drop("cell", "row")
