"""Convert conversations to training examples: token ids with turn markers, and a loss mask.

Examples are assembled from token ids and never built as a single string. Each text is escaped and
encoded separately, the template's reserved ids are inserted in between, and the mask is derived
from prefix sums of the segment lengths. As a result, no token spans a mask boundary and no text can
inject a marker.

Turns are ordered by turn number, nulls last, with ties broken by role and then by text. A null role
or text is treated as empty, duplicate rows are kept as separate turns, and long texts are never
truncated. Rows with a null conversation id form a single conversation. Other columns are ignored,
and empty input produces empty output.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    left,
    lit,
    octet_length,
    struct,
    xxhash64,
    zip_with,
)

from assaylens.llm.arrays import sizes_to_bounds, slice_by_weight
from assaylens.llm.bpe import BytePairEncoding
from assaylens.llm.chat_templates import ChatTemplate
from assaylens.llm.texts import (
    BATCH_BYTES,
    sanitize_text,
    to_struct_array,
    rebatch_by_group,
)
from assaylens.operators.joins import join_nulls_alike
from assaylens.operators.ordered import nulls_last, with_running_total
from assaylens.storage import materialize_and_count, read_bytes

_EXAMPLE_KEY = ["conv_id", "part"]
_ASSEMBLED_SCHEMA = (
    "input_ids array<int>, loss_mask array<boolean>, turn_starts array<int>"
)
_DECODED_SCHEMA = (
    "formatted string, roles array<string>, texts array<string>, loss_text string"
)

# The segments of a turn, in order. Unused segments have zero length.
_BEGIN, _OPENER, _ROLE, _DIVIDER, _TEXT, _CLOSER = _SEGMENTS = range(6)
# Per-turn overhead on top of the role and text, so that empty turns count toward the size limit.
_BYTES_PER_TURN = 16
_IDS_PER_BATCH = 1 << 20


def _turn_order() -> list[Column]:
    """Return the sort keys for turns. Texts sort by prefix and then hash to keep the keys small."""
    return [*nulls_last("turn"), col("role"), left("text", lit(64)), xxhash64("text")]


def _split_conversations(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Add `part`: 0 for conversations within `max_bytes`, else increasing from 1 in turn order."""
    size = col("size")
    totals = turns.groupBy("conv_id").agg(F.sum(size).alias("size"))
    long_ids, n_long = materialize_and_count(
        totals.filter(size > max_bytes).drop("size"), lit(True)
    )
    if not n_long:
        return turns.withColumn("part", lit(0).cast("long"))
    short_df, long_df = (
        join_nulls_alike(turns, long_ids, ["conv_id"], how) for how in ("anti", "semi")
    )
    cumulative_df = with_running_total(
        long_df, ["conv_id"], _turn_order(), size, "reached"
    )
    split_df = cumulative_df.withColumn(
        "part", 1 + floor((col("reached") - size) / max_bytes)
    )
    return short_df.withColumn("part", lit(0)).unionByName(split_df.drop("reached"))


class ChatFormatter:
    """Formats conversations using a chat template and the byte-level BPE tokenizer at `path`.

    `reserved` maps each control string in the template to an id above the tokenizer's id range.
    """

    def __init__(
        self, spark: SparkSession, path: str, template: ChatTemplate = ChatTemplate()
    ):
        config = json.loads(read_bytes(path))
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._first_reserved = (
            max((config["model"]["vocab"] | self._special).values()) + 1
        )
        self._codec = BytePairEncoding(spark, path, match_special=False).codec
        self.template = template
        self.reserved = {
            c: id_ for id_, c in enumerate(template.controls, self._first_reserved)
        }

    def format(
        self,
        turns: DataFrame,
        max_bytes: int = 4 << 20,
        id_col: str = "conv_id",
        turn_col: str = "turn",
        role_col: str = "role",
        text_col: str = "text",
    ) -> DataFrame:
        """Return one example per conversation: id, `part`, `input_ids`, `loss_mask`, `turn_starts`.

        `part` is 0 unless the conversation exceeds `max_bytes`. In that case it is split at turn
        boundaries into examples of roughly that size, which can be assembled by separate tasks, and
        `part` increases from 1.
        """
        df = turns.select(
            id_col, turn_col, sanitize_text(role_col), sanitize_text(text_col)
        )
        size = (
            octet_length("role").cast("long") + octet_length("text") + _BYTES_PER_TURN
        )
        df = df.toDF("conv_id", "turn", "role", "text").withColumn("size", size)
        escaped = {
            f"safe_{c}": self.template.escaped(c, self._special)
            for c in ("role", "text")
        }
        sorted_df = (
            _split_conversations(df, max_bytes)
            .repartition(*_EXAMPLE_KEY)
            .sortWithinPartitions(*_EXAMPLE_KEY, *_turn_order())
            .withColumns(escaped)
            .select(*_EXAMPLE_KEY, "role", "size", *escaped)
        )
        schema = f"{sorted_df.select(*_EXAMPLE_KEY).schema.toNullable().toDDL()}, {_ASSEMBLED_SCHEMA}"
        return sorted_df.mapInArrow(self._examples, schema).withColumnRenamed(
            "conv_id", id_col
        )

    def _examples(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, _EXAMPLE_KEY):
            sizes = np.diff(sizes_to_bounds(batch["size"].to_numpy())[bounds])
            for span in slice_by_weight(sizes, BATCH_BYTES):
                offsets = bounds[span.start : span.stop + 1]
                yield self._assemble(
                    batch[offsets[0] : offsets[-1]], offsets - offsets[0]
                )

    def _marker_ids(self) -> np.ndarray:
        """Return each role's opening and closing marker ids, with a final row for custom roles."""
        pairs = [*self.template.markers.values(), self.template.named[::2]]
        return np.array([[self.reserved[marker] for marker in pair] for pair in pairs])

    def _assemble(self, turns: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        """Build one example from the `turns` between each pair of consecutive `bounds`."""
        template = self.template
        encode = self._codec().encode
        role_idx = pc.index_in(
            turns["role"], pa.array(list(template.markers), pa.string())
        )
        role_idx = role_idx.fill_null(-1).to_numpy()
        texts = encode(turns["safe_text"])
        roles = encode(turns["safe_role"].filter(role_idx < 0))

        sizes = np.zeros((len(turns), len(_SEGMENTS)), np.int64)
        sizes[bounds[:-1], _BEGIN] = sizes[role_idx < 0, _DIVIDER] = sizes[
            :, [_OPENER, _CLOSER]
        ] = 1
        sizes[role_idx < 0, _ROLE], sizes[:, _TEXT] = (
            roles.value_lengths(),
            texts.value_lengths(),
        )
        segment_bounds = sizes_to_bounds(sizes.ravel())
        starts = segment_bounds[:-1].reshape(sizes.shape)

        # Lay out markers and negative placeholders, then replace the latter with role and text ids.
        layout = np.zeros(sizes.shape, np.int32)
        layout[:, _BEGIN] = self.reserved[template.begin]
        layout[:, _DIVIDER] = self.reserved[template.named[1]]
        layout[:, [_OPENER, _CLOSER]] = self._marker_ids()[role_idx]
        layout[:, [_ROLE, _TEXT]] = -_ROLE, -_TEXT
        ids = layout.ravel().repeat(sizes.ravel())
        ids[ids == -_ROLE], ids[ids == -_TEXT] = roles.flatten(), texts.flatten()

        is_trained = np.isin(
            turns["role"].to_numpy(zero_copy_only=False), template.trained_roles
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[starts[is_trained, _TEXT]] += 1
        mask_deltas[starts[is_trained, _CLOSER] + template.train_on_closer] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)

        example_bounds = segment_bounds[bounds * len(_SEGMENTS)]
        turn_starts = starts[:, _OPENER] - example_bounds[:-1].repeat(np.diff(bounds))
        return pa.record_batch(
            {
                **{key: turns[key].take(bounds[:-1]) for key in _EXAMPLE_KEY},
                "input_ids": pa.ListArray.from_arrays(example_bounds, ids),
                "loss_mask": pa.ListArray.from_arrays(example_bounds, mask),
                "turn_starts": pa.ListArray.from_arrays(
                    bounds, turn_starts.astype(np.int32)
                ),
            }
        )

    def read_back(self, examples: DataFrame) -> DataFrame:
        """Decode `input_ids` and `loss_mask` into readable columns for auditing or inspection.

        `formatted` is the text the model sees, including markers and escapes. `turns` lists each
        original `role` and `text`, and `loss_text` concatenates the texts included in the loss.
        """

        def decode_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for ids, masks in batches:
                for rows in slice_by_weight(
                    ids.value_lengths().to_numpy(), _IDS_PER_BATCH
                ):
                    yield self._decode(ids[rows], masks[rows])

        def build_turn(role: Column, text: Column) -> Column:
            return struct(unescape(role).alias("role"), unescape(text).alias("text"))

        unescape = self.template.unescaped
        decoded_col = col("formatted")
        decoded = arrow_udf(decode_batches, _DECODED_SCHEMA)("input_ids", "loss_mask")
        return examples.withColumn("formatted", decoded).withColumns(
            {
                "formatted": decoded_col["formatted"],
                "turns": zip_with(
                    decoded_col["roles"], decoded_col["texts"], build_turn
                ),
                "loss_text": unescape(decoded_col["loss_text"]),
            }
        )

    def _decode(self, id_lists: pa.ListArray, masks: pa.ListArray) -> pa.StructArray:
        ids = id_lists.flatten().to_numpy()
        mask = masks.flatten().to_numpy(zero_copy_only=False)
        example_bounds = sizes_to_bounds(id_lists.value_lengths().to_numpy())
        is_text = ids < self._first_reserved

        def decode_segments(bounds: np.ndarray, selected: np.ndarray) -> pa.Array:
            segments = pa.ListArray.from_arrays(
                sizes_to_bounds(selected)[bounds], ids[selected]
            )
            return self._codec().decode(segments)

        def group_by_example(positions: np.ndarray, values: pa.Array) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                positions.searchsorted(example_bounds), values
            )

        positions = np.flatnonzero(~is_text)
        markers = ids[positions]
        texts = decode_segments(np.append(positions, len(ids)), is_text)
        marker_strs = pa.array(self.template.controls).take(
            markers - self._first_reserved
        )
        marked_texts = pc.binary_join_element_wise(marker_strs, texts, "")

        opener_idx, role_idx = np.nonzero(markers[:, None] == self._marker_ids()[:, 0])
        roles = pa.array([*self.template.markers, None], pa.string()).take(role_idx)
        is_custom_role = role_idx == len(self.template.markers)
        return to_struct_array(
            {
                "formatted": pc.binary_join(
                    group_by_example(positions, marked_texts), ""
                ),
                "roles": group_by_example(
                    positions[opener_idx], pc.coalesce(roles, texts.take(opener_idx))
                ),
                "texts": group_by_example(
                    positions[opener_idx], texts.take(opener_idx + is_custom_role)
                ),
                "loss_text": decode_segments(example_bounds, is_text & mask),
            }
        )
