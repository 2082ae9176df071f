"""Chat formatting without the earlier snapshots of the same conversation.

Chat services log a conversation again after each turn, so one log is often the beginning
of a longer one. Each turn gets a rolling hash of everything up to it; a conversation whose
last hash is met inside another is dropped by an anti-join, and the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX = ["turns", "hash_a", "hash_b"]


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns, hash_a, hash_b, is_last) for every prefix of every conversation.

    Two 64-bit hashes cover position, role and text of all turns so far. Repeated rows
    count once; turns with the same number follow by role and text; null counts as empty.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), *(
        F.xxhash64(F.lit(seed), F.coalesce("text", F.lit(""))).alias(f"text_{seed}")
        for seed in ("a", "b"))).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text_a", "text_b")
    placed = turns.withColumn("turns", F.row_number().over(order)).withColumn(
        "is_last", F.lead(F.lit(False), 1, True).over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("conv_id", "turns", *(
        F.bit_xor(F.xxhash64("turns", "role", f"text_{s}")).over(so_far).alias(f"hash_{s}")
        for s in ("a", "b")), "is_last")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns, n_logs) of the conversations that begin no longer one.

    Of equal conversations the one with the smallest id stays; ``n_logs`` counts them.
    Rows without a conv_id belong to no conversation and are left out.
    """
    prefixes = prefix_hashes(conversations.filter("conv_id is not null"))
    whole = prefixes.filter("is_last").groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logs"))
    inner = prefixes.filter("not is_last").select(*PREFIX).distinct()
    return whole.join(inner, PREFIX, "left_anti").select("conv_id", "turns", "n_logs")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns, n_logs and the rendered chat of every maximal conversation.

    Each turn becomes ``<|role|>``, a line break, its text and ``<|end|>``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    kept = maximal_conversations(conversations)
    chats = conversations.select("conv_id", "turn", "role", "text").join(kept, "conv_id").groupBy("conv_id").agg(
        F.first("turns").cast("long").alias("n_turns"), F.first("n_logs").alias("n_logs"),
        F.sort_array(F.collect_set(turn)).alias("all"))
    return chats.select("conv_id", "n_turns", "n_logs", F.array_join(F.transform(
        "all", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"],
                                  F.lit("<|end|>"))), "\n").alias("chat"))


def training_chats(spark, data_dir: str) -> DataFrame:
    """The rendered maximal conversations of a folder's tables."""
    return render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
