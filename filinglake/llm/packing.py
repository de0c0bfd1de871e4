"""Best-fit packing of whole documents into as few training sequences as possible.

Only the histogram of lengths is collected to the driver. The resulting plan consists of runs of
sequences with the same layout, and each chunk is assigned a slot by its global rank in length order.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    when,
)

from filinglake.llm.packing_plan import Configuration, plan_sequences
from filinglake.llm.ranking import with_global_offset
from filinglake.llm.tasks import named, store, unique_column_name
from filinglake.llm.transducer import ID_BYTES
from filinglake.session import create_local_df

SEQUENCE_CAPACITY = 2048


def split_into_chunks(
    encoded: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Append ``eos_id`` to each row's ``token_ids`` and split only rows that exceed ``capacity``.

    Returns the id column, a zero-based ``piece`` index, ``start``, ``length`` and the chunk's
    ``token_ids``. The first chunk holds the remainder and all later ones are full. Null or empty
    ``token_ids`` produce one chunk containing only the EOS token. Null and duplicate document ids
    pass through; other columns are dropped.
    """
    eos_bytes = lit(eos_id.to_bytes(ID_BYTES, "little"))
    token_ids = concat(coalesce("token_ids", lit(b"")), eos_bytes)
    n_tokens = expr(f"octet_length(token_ids) div {ID_BYTES}")
    chunk_ends = sequence(
        (n_tokens - 1) % capacity + 1, n_tokens, lit(capacity).cast("bigint")
    )
    start = greatest(col("end") - capacity, lit(0))
    length = least("end", lit(capacity))
    return (
        encoded.select(named(doc_id), token_ids.alias("token_ids"))
        .select("*", posexplode(chunk_ends).alias("piece", "end"))
        .select(
            named(doc_id),
            "piece",
            start.alias("start"),
            length.alias("length"),
            substring("token_ids", ID_BYTES * start + 1, ID_BYTES * length).alias(
                "token_ids"
            ),
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    ties: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack chunks by ``length``, adding ``sequence_id`` and ``offset``, both contiguous from 0.

    Chunks of equal length are ordered by the ``ties`` columns, nulls first, and duplicate rows each
    get their own slot. A row whose length is null, below 1 or above ``capacity`` is kept, with null
    in both output columns. Empty input gives empty output. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others pass through.
    """
    chunks = store(chunks.drop("sequence_id", "offset"), "pieces")
    length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(length).count().collect())
    n_invalid = histogram.pop(None, 0)

    position_col = unique_column_name(chunks, "position")
    slot_col = unique_column_name(chunks, "slot")
    ranked, _ = with_global_offset(chunks, position_col, [length, *map(named, ties)])
    # A plan has only a few configurations per length, so this table does not grow with the corpus.
    slots = create_local_df(
        chunks.sparkSession,
        _build_slot_assignments(
            plan_sequences(histogram, capacity), first_position=n_invalid
        ),
        "length bigint, first bigint, last bigint, each bigint, sequence_id bigint, offset bigint",
    ).select(struct("*").alias(slot_col))

    run = col(slot_col)
    position = col(position_col)
    join_condition = (length == run["length"]) & position.between(
        run["first"], run["last"]
    )
    index_in_run = position - run["first"]
    placement = {
        "sequence_id": run["sequence_id"]
        + call_function("div", index_in_run, run["each"]),
        "offset": run["offset"] + index_in_run % run["each"] * run["length"],
    }
    return (
        ranked.join(broadcast(slots), join_condition, "left")
        .withColumns(placement)
        .drop(position_col, slot_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` and chunk ``lengths`` for an attention mask.

    Chunks with a null ``sequence_id`` are dropped. Group size is bounded by the sequence capacity.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _build_slot_assignments(
    plan: Mapping[Configuration, int], first_position: int
) -> list[tuple[int, ...]]:
    """Return the chunk position range and placement for each length in each configuration."""
    runs_by_length, sequence_id = defaultdict(list), 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, n_per_sequence in Counter(configuration).items():
            runs_by_length[length].append(
                (n_per_sequence * n_sequences, n_per_sequence, sequence_id, offset)
            )
            offset += n_per_sequence * length
        sequence_id += n_sequences

    slots, position = [], first_position
    for length in sorted(runs_by_length):
        for n_chunks, *placement in runs_by_length[length]:
            slots.append((length, position, position + n_chunks - 1, *placement))
            position += n_chunks
    return slots
