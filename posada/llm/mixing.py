"""Mixing documents to target shares of sources, languages and topics by raking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.common import stored, unit_hash

#: A document's topic is the first of these with one of its marks in the text, else "general".
TOPICS = {
    "legal": ("license", "licence", "copyright"),
    "computing": ("password", "token", "api_key", "http", "@"),
    "records": (" | ", "\t"),
}
#: Share of the tokens that a value gets: its own share raised to this power, then normalised.
TEMPERING = {"source": 0.7, "lang": 0.8, "topic": 0.9}
#: Raking stops when every total is within this part of its target.
TOLERANCE = 1e-3
MAX_SWEEPS = 50
#: Raking keeps up to so many cells in one task.
TASK_CELLS = 100_000
#: Share of the tokens in cells that need no document twice; rarer cells may repeat theirs.
CALIBRATED = 0.95


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The first topic that has a mark in the text, in either case; "general" without any."""
    text = F.lower(text)
    found = [F.when(reduce(Column.__or__, [text.contains(mark) for mark in marks]), name)
             for name, marks in topics.items()]
    return F.coalesce(*found, F.lit("general"))


#: Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which are written without spaces between words.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]"


def token_count(text: Column) -> Column:
    """Spaces plus one, and letters of scripts without spaces: a stand-in for tokens that needs no tokenizer."""
    text = F.coalesce(text, F.lit(""))
    return (2 * F.length(text) + 1 - F.length(F.replace(text, F.lit(" "), F.lit("")))
            - F.length(F.regexp_replace(text, UNSPACED, ""))).cast("long")


def tempered_targets(cells: DataFrame, powers: dict[str, float] = TEMPERING) -> dict[str, DataFrame]:
    """Target shares (value, share) for each column, which lift rare values and lower common ones."""
    targets = {}
    for name, power in powers.items():
        totals = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
        whole = totals.agg(F.sum("size")).first()[0] or 1.0
        targets[name] = stored(totals.select("value", (F.col("size") / whole).alias("share")), "mixing")
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Adds ``weight``: the share of each cell such that every column's totals meet its targets.

    ``cells`` holds one row of ``tokens`` per combination of the target columns.  Each sweep scales
    the weights to one column's targets after the other, as one job.  Up to :data:`TASK_CELLS`
    cells share a task, which spares the sweeps their shuffles; more are dealt by value.  Values
    without a target get the weight zero.  If the targets contradict each other, the last sweep's
    weights are returned.
    """
    names = cells.columns
    raked = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name, target in targets.items():
        shares = target.select(F.col("value").alias(f"{name} value"), F.col("share").alias(f"{name} share"))
        raked = raked.join(shares, F.col(name).eqNullSafe(F.col(f"{name} value")), "left").drop(f"{name} value")
    raked = stored(raked, "mixing")
    few = raked.count() <= TASK_CELLS
    for _ in range(MAX_SWEEPS):
        raked = (raked.coalesce(1) if few else raked).withColumn("off", F.lit(0.0))
        for name in targets:
            total = F.sum("weight").over(Window.partitionBy(name))
            factor = F.when(total > 0, F.coalesce(f"{name} share", F.lit(0.0)) / total).otherwise(0.0)
            raked = raked.withColumn("factor", factor).withColumns({
                "weight": F.col("weight") * F.col("factor"),
                "off": F.greatest("off", F.when(F.col("factor") > 0, F.abs(F.col("factor") - 1)))}).drop("factor")
        raked = stored(raked, "mixing")
        if (raked.agg(F.max("off")).first()[0] or 0.0) < TOLERANCE:
            break
    return raked.select(*names, "weight")


def mixed(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 17) -> DataFrame:
    """Chooses documents, some of them several times, so that the chosen tokens meet the target shares.

    ``docs`` needs doc_id, text, lang and source.  Returns (doc, topic, tokens, rate, copies,
    probability, sampled), with the whole row in ``doc``.  The rate is the cell's raked weight per
    token, scaled so that cells with :data:`CALIBRATED` of all tokens need no document twice; a
    rare cell can thus not shrink the sample.  ``copies`` is how often the document belongs in the
    mixture: the whole part of its rate, and one more with the chance of the rest.  So the expected
    tokens, times copies, are in the target proportions.  ``sampled`` tells whether there is any
    copy, and ``probability`` how likely that was.  The draw depends on the seed, doc_id and text
    only, so repeated rows share their fate.  Null sources and languages are values of their own.
    ``targets`` maps source, lang and topic to tables (value, share); by default shares are
    tempered.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col("source").alias("source"), F.col("lang").alias("lang"),
                       topic_of(F.col("text")).alias("topic"), token_count(F.col("text")).alias("tokens"))
    cells = stored(rows.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")), "mixing")
    raked = rake(cells, targets or tempered_targets(cells))
    rate = F.col("weight") / F.col("tokens")
    full = raked.filter(rate > 0).agg(F.percentile(rate, F.lit(CALIBRATED), F.col("tokens"))).first()[0] or 1.0
    rates = stored(raked.select(F.struct("source", "lang", "topic").alias("cell"), (rate / full).alias("rate")), "mixing")
    found = rows.join(rates, F.struct("source", "lang", "topic").eqNullSafe(F.col("cell")), "left").select(
        "doc", "topic", "tokens", F.coalesce("rate", F.lit(0.0)).alias("rate"))
    more = unit_hash(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text")) < F.col("rate") - F.floor("rate")
    found = found.withColumn("copies", F.floor("rate") + more.cast("long"))
    return found.withColumns({"probability": F.least("rate", F.lit(1.0)), "sampled": F.col("copies") > 0})
