"""Text pairs for encoder training: selection, count windows, duplicate-free
groups, step counts and the in-batch ranking objective."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from revlake.functions.payload import gateway_parse, gateway_texts
from revlake.operators.ranking import blocked_row_number

BATCH_SIZE = 300
GROUP_SIZE = 8
EPOCHS = 3
WARMUP_TENTHS = 1  # warm-up share of all steps, in tenths
LOSS_SCALE = 20.0

# Offsets per block when numbering a topic partition's messages.
OFFSET_BLOCK = 1 << 17


def select_text_pairs(messages: DataFrame, anchor: str = "review", positive: str = "movie", value_col: str = "value") -> DataFrame:
    """Messages whose JSON object holds non-empty strings under both keys.

    Texts are kept as given (no trimming or case change); a blank string
    counts as non-empty.
    """
    read = messages.withColumn("_t", gateway_texts(F.col(value_col), [anchor, positive]))
    pairs = read.select("partition", "offset", F.col("_t")[0].alias("anchor"), F.col("_t")[1].alias("positive"))
    return pairs.where((F.col("anchor") != "") & (F.col("positive") != ""))


def counted_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages whose body parses as any JSON value (null included)."""
    read = messages.withColumn("_parses", gateway_parse(F.col(value_col).cast("binary"))["parses"])
    return read.where("_parses").drop("_parses")


def count_batches(messages: DataFrame, size: int = BATCH_SIZE, key: str = "partition", order_by: str = "offset") -> DataFrame:
    """Tumbling windows of ``size`` messages per key, released only when full
    and followed by at least one more message.

    With N messages under a key, batches 0 .. floor((N-1)/size) - 1 are
    released; the rest waits.  Ranks come from ``blocked_row_number`` so a
    single busy key is not sorted in one task.
    """
    ranked = blocked_row_number(
        messages.withColumn("_blk", F.floor(F.col(order_by) / OFFSET_BLOCK)), [key], ["_blk"], [order_by]
    ).drop("_blk")
    totals = messages.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    released = totals.select(key, F.floor((F.col("_n") - 1) / size).alias("_released"))
    return (
        ranked.withColumn("batch_id", F.floor((F.col("rank") - 1) / size).cast("long"))
        .join(released, key)
        .where(F.col("batch_id") < F.col("_released"))
        .drop("_released", "rank")
    )


GROUPED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
    ]
)


def _normal(text: str) -> str:
    return text.strip().lower()


def _groups_of(pdf: pd.DataFrame, size: int) -> pd.DataFrame:
    """First-fit over the seeded order: a pair joins the first open group
    holding none of its texts; full groups close, unfilled ones are dropped."""
    open_groups: list[tuple[list[int], set[str]]] = []
    closed: list[list[int]] = []
    for i, a, p in zip(pdf.index, pdf["anchor"], pdf["positive"]):
        forms = {_normal(a), _normal(p)}
        for members, seen in open_groups:
            if not (forms & seen):
                members.append(i)
                seen |= forms
                if len(members) == size:
                    closed.append(members)
                    open_groups.remove((members, seen))
                break
        else:
            if size == 1:
                closed.append([i])
            else:
                open_groups.append(([i], set(forms)))
    rows = []
    for g, members in enumerate(closed):
        for i in members:
            rows.append((pdf.at[i, "partition"], pdf.at[i, "offset"], pdf.at[i, "batch_id"], g))
    return pd.DataFrame(rows, columns=["partition", "offset", "batch_id", "group_id"])


def no_duplicate_groups(pairs: DataFrame, size: int = GROUP_SIZE, seed: int = 100) -> DataFrame:
    """Groups of ``size`` pairs within each batch, no normal form (trimmed,
    lowercased text) repeated across two pairs of a group.

    A batch holds at most the batch size of messages, so each
    ``applyInPandas`` group is bounded.
    """
    ordered = pairs.withColumn("_draw", F.xxhash64(F.lit("groups"), F.lit(seed), "partition", "offset"))

    def assign(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_draw", "offset"]).reset_index(drop=True)
        return _groups_of(pdf, size)

    return ordered.select("partition", "offset", "batch_id", "anchor", "positive", "_draw").groupBy(
        "partition", "batch_id"
    ).applyInPandas(assign, GROUPED)


def step_counts(pairs_per_batch: DataFrame, group_size: int = GROUP_SIZE, epochs: int = EPOCHS, warmup_tenths: int = WARMUP_TENTHS) -> DataFrame:
    """``steps = pairs div group_size`` and ``warmup = floor(steps * epochs * share)``, in integers."""
    steps = F.floor(F.col("pairs") / group_size).cast("long")
    return pairs_per_batch.withColumn("steps", steps).withColumn(
        "warmup", F.floor(F.col("steps") * epochs * warmup_tenths / 10).cast("long")
    )


def embedding_pairs(embeddings: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """Stand-in pairs: per label, rows in vec_id order paired 1st-2nd, 3rd-4th, ...

    Pair k is in group k div group_size; an odd last row is dropped.
    """
    rows = embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    ranked = blocked_row_number(
        rows.withColumn("_blk", F.floor(F.col("vec_id") / OFFSET_BLOCK)), ["label"], ["_blk"], ["vec_id"]
    )
    # a group's rows are gathered once, and neighbours in it are the pairs
    group = F.floor((F.col("rank") - 1) / (2 * group_size)).cast("long").alias("group_id")
    groups = ranked.groupBy("label", group).agg(F.sort_array(F.collect_list(F.struct("rank", "embedding"))).alias("rows"))
    pair = F.transform(
        F.sequence(F.lit(1), F.floor(F.size("rows") / 2).cast("int")),
        lambda i: F.struct(
            (F.col("group_id") * group_size + i - 1).alias("pair_id"),
            F.element_at("rows", i * 2 - 1)["embedding"].alias("anchor"),
            F.element_at("rows", i * 2)["embedding"].alias("positive"),
        ),
    )
    return groups.where(F.size("rows") > 1).select("label", "group_id", F.inline(pair))


def _cosine(a: Column, b: Column) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    return dot / (na * nb)


def in_batch_ranking_loss(pairs: DataFrame, scale: float = LOSS_SCALE) -> DataFrame:
    """Mean over a group's anchors of cross-entropy over scaled cosine scores,
    the group's other positives serving as negatives.

    Each group (at most the group size of pairs) is gathered into one row and
    scored with array functions; no pair-by-pair join is made.  The loss is
    null when a vector is all zeros or lengths differ in the group.
    """
    g = pairs.groupBy("label", "group_id").agg(
        F.sort_array(F.collect_list(F.struct("pair_id", "anchor", "positive"))).alias("m")
    )
    m = F.col("m")
    n = F.size(m)
    valid = F.aggregate(
        m,
        F.lit(True),
        lambda ok, r: ok
        & (F.size(r["anchor"]) == F.size(F.element_at(m, 1)["anchor"]))
        & (F.size(r["positive"]) == F.size(F.element_at(m, 1)["anchor"]))
        & F.exists(r["anchor"], lambda x: x != 0)
        & F.exists(r["positive"], lambda x: x != 0),
    )

    def anchor_loss(r: Column) -> Column:
        scores = F.transform(m, lambda q: F.lit(scale) * _cosine(r["anchor"], q["positive"]))
        top = F.array_max(scores)
        lse = top + F.log(F.aggregate(scores, F.lit(0.0), lambda s, x: s + F.exp(x - top)))
        return lse - F.lit(scale) * _cosine(r["anchor"], r["positive"])

    total = F.aggregate(F.transform(m, anchor_loss), F.lit(0.0), lambda s, x: s + x)
    return g.select(
        "label",
        "group_id",
        n.cast("int").alias("pairs"),
        F.when(valid, total / n).alias("loss"),
    )
