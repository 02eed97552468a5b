"""Chat training text from logs that store a conversation again after each turn.

Such logs hold many prefixes of the same conversation. Every stored
conversation gets a hash after each of its turns; one whose last hash occurs
inside a longer conversation is a snapshot of it and is left out. Equal
conversations are kept once, under the smallest id. What remains is rendered
with role markers.

The hash after a turn combines, by exclusive or, the hashes of all turns so
far, each with its number. It can therefore be built from blocks of turns: a
conversation of any length is spread over tasks block by block, and its text
comes out as one row per block.

Turn numbers start at 0 in every conversation; a turn without a number comes
first. Rows that repeat a turn entirely count once. Texts and roles may be
null: they render as empty text and as "unknown". Rows without a conversation
id are left out, since they belong to no conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huegraph.session import cut_lineage

TURNS_A_BLOCK = 64
TEMPLATE = "'<|im_start|>', coalesce(t.role, 'unknown'), '\\n', coalesce(t.text, ''), '<|im_end|>\\n'"


def turn_blocks(turns: DataFrame) -> DataFrame:
    """``(conv_id, block, turns, hashes)``: sorted distinct turns of each block and the hash of each turn.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Two hashes with different seeds are kept a turn, so that chance agreement is out of reach.
    """
    turn = F.struct("turn", "role", "text")
    block = F.coalesce(F.floor(F.col("turn") / TURNS_A_BLOCK), F.lit(0)).cast("bigint")
    return (turns.where("conv_id is not null").groupBy("conv_id", block.alias("block"))
            .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
            .withColumn("hashes", F.expr("transform(turns, t -> struct(xxhash64(t.turn, isnull(t.role), t.role, isnull(t.text), t.text, 1) as h1, "
                                         "xxhash64(t.turn, isnull(t.role), t.role, isnull(t.text), t.text, 2) as h2))")))


def prefix_hashes(blocks: DataFrame) -> DataFrame:
    """``(conv_id, n_before, h1, h2, is_last)``: the hash of a conversation after each of its turns."""
    folded = lambda h, upto: f"aggregate(slice(hashes, 1, {upto}), 0L, (x, t) -> x ^ t.{h})"
    sums = blocks.select("conv_id", "block", F.size("turns").alias("n"), *[F.expr(folded(h, "size(hashes)")).alias(h) for h in ("h1", "h2")])
    earlier = ("partition by conv_id order by block rows between unbounded preceding and 1 preceding")
    sums = cut_lineage(sums.selectExpr(
        "conv_id", "block", f"coalesce(sum(n) over ({earlier}), 0) as n_before", f"coalesce(bit_xor(h1) over ({earlier}), 0L) as before1",
        f"coalesce(bit_xor(h2) over ({earlier}), 0L) as before2", "lead(block) over (partition by conv_id order by block) is null as ends"))
    after = "transform(sequence(1, size(hashes)), k -> struct(k as k, {} as h1, {} as h2))".format(folded("h1", "k"), folded("h2", "k"))
    return (blocks.select("conv_id", "block", F.size("hashes").alias("n"), F.expr(f"inline({after})")).join(sums, ["conv_id", "block"])
            .selectExpr("conv_id", "n_before + k as n_turns", "h1 ^ before1 as h1", "h2 ^ before2 as h2", "ends and k = n as is_last"))


def longest_conversations(blocks: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_copies)`` of each conversation that no longer one begins with.

    ``n_copies`` counts the equal conversations that this one stands for.
    """
    prefixes = cut_lineage(prefix_hashes(blocks))
    key = ["h1", "h2", "n_turns"]
    whole = (prefixes.where("is_last").groupBy(*key)
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")))
    inner = prefixes.where("not is_last").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", "n_turns", "n_copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, n_turns, n_copies, text)``: rendered text of the longest conversations.

    Conversations of up to TURNS_A_BLOCK turns have the single part 0; longer
    ones continue in further parts, to be joined in order.
    """
    blocks = cut_lineage(turn_blocks(turns))
    kept = cut_lineage(longest_conversations(blocks))
    text = F.expr(f"array_join(transform(turns, t -> concat({TEMPLATE})), '')")
    return blocks.join(kept, "conv_id").select("conv_id", F.col("block").alias("part"), "n_turns", "n_copies", text.alias("text"))
