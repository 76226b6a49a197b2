"""Training texts from logged conversations, without the snapshots of conversations that went on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 1 and hash each prefix that ends with them.

    A prefix hash is the exclusive-or of the hashes of its numbered turns, kept twice with different seeds
    (128 bits), so it rolls along a window without looking back.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", "role", "text").withColumn("position", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def rolling(seed: int):
        value = F.xxhash64(F.lit(seed), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        return F.bit_xor(value).over(so_far)

    whole = Window.partitionBy("conv_id")
    return (numbered.withColumn("h1", rolling(1)).withColumn("h2", rolling(2))
            .withColumn("n_turns", F.count(F.lit(1)).over(whole)))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``(conv_id, n_copies)`` of the conversations that no longer conversation starts with.

    Equal conversations are combined first, under the smallest id, so a conversation logged many times is
    one row in the anti-join.
    """
    whole = (prefixes.where("position = n_turns").groupBy("position", "h1", "h2")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")))
    continued = prefixes.where("position < n_turns").select("position", "h1", "h2").distinct()
    return whole.join(continued, ["position", "h1", "h2"], "left_anti").select("conv_id", "n_copies")


def render_chats(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: ``conv_id``, ``n_turns``, ``n_copies``, ``text``.

    Turns follow their number; repeated numbers are ordered by role and text, null numbers come first. A null
    role renders as ``unknown`` and a null text as empty. Rows without a conversation id form one
    conversation. Markers written inside a message are broken up with a space so that they cannot end the
    message early. Other columns are ignored; an empty table gives an empty result.
    """
    prefixes = with_prefix_hashes(turns)
    kept = maximal_conversations(prefixes).withColumnRenamed("conv_id", "kept_id")
    body = F.coalesce(F.col("text"), F.lit(""))
    for marker in (TURN_START, TURN_END):
        body = F.replace(body, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    message = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), body, F.lit(TURN_END + "\n"))
    return (prefixes.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
            .groupBy("conv_id")
            .agg(F.max("n_turns").alias("n_turns"), F.max("n_copies").alias("n_copies"),
                 F.sort_array(F.collect_list(F.struct("position", message.alias("message")))).alias("messages"))
            .select("conv_id", "n_turns", "n_copies", F.array_join("messages.message", "").alias("text")))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return render_chats(spark.read.parquet(f"{folder}/conversations.parquet"))
