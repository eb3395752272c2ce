"""SentencePiece encoding and decoding with the unigram model (Kudo 2018).

Each text is encoded as the sequence of pieces with the highest total log score. It is first split
at boundaries that no piece can span, which yields roughly word-length segments. Viterbi search then
runs once per distinct segment in a batch, vectorized across segments; the few longest finish in a
scalar loop. No shuffle is required.

Texts are not normalized, so decoding returns exactly the text that was encoded.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from dockhop.llm import batches
from dockhop.llm.frames import pack_row, unpack_row
from dockhop.llm.trie import DoubleArrayTrie

SPACE_MARKER = "▁"
# An out-of-vocabulary character scores this far below the rarest piece.
_FALLBACK_PENALTY = 10.0
# Protobuf field numbers for the model type, the two scored model types, and float widths in bytes.
_TRAINER_FIELD, _TYPE_FIELD = 2, 3
_UNIGRAM, _BPE = 1, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}
# Below this many segments, a vectorized step is slower than a scalar loop over their pieces.
_FEWEST_IN_STEP = 16
_EDGES_PER_LOOP = 1 << 16


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a protobuf message, such as a model file."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            stream.read(_WIRE_TYPE_SIZES.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )


def _read_model_type(model_proto: bytes) -> int:
    trainer_spec = dict(_iter_protobuf_fields(model_proto)).get(_TRAINER_FIELD, b"")
    return dict(_iter_protobuf_fields(trainer_spec)).get(_TYPE_FIELD, _UNIGRAM)


def _zipf_log_scores(negated_ranks: np.ndarray) -> np.ndarray:
    """Convert negated ranks to log probabilities using Zipf's law."""
    weights = 1 / (1 + np.minimum(-negated_ranks, len(negated_ranks)))
    return np.log(weights / weights.sum())


def _viterbi_forward(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
):
    """Return, for each byte, the last lattice edge of the best path from its segment's start."""
    best_scores = np.full(offsets[-1], -np.inf)
    best_edges = np.zeros(offsets[-1], np.int64)
    depths = starts - offsets[batches.offsets_to_row_indices(offsets)[starts]]
    order = np.argsort(depths, kind="stable")
    lengths = np.sort(np.diff(offsets))
    vectorized_depth = (
        lengths[-_FEWEST_IN_STEP] if len(lengths) >= _FEWEST_IN_STEP else 1
    )
    vectorized_edges, scalar_edges = np.split(
        order, [np.count_nonzero(depths < vectorized_depth)]
    )
    step_starts = np.flatnonzero(batches.run_start_mask(depths[vectorized_edges]))
    for step, edges in enumerate(np.split(vectorized_edges, step_starts[1:])):
        path_score = scores[edges] + (best_scores[starts[edges] - 1] if step else 0)
        is_better = path_score > best_scores[ends[edges] - 1]
        last_byte = ends[edges[is_better]] - 1
        best_scores[last_byte], best_edges[last_byte] = (
            path_score[is_better],
            edges[is_better],
        )
    scores_view = memoryview(best_scores)
    edges_view = memoryview(best_edges)
    for chunk_start in range(0, len(scalar_edges), _EDGES_PER_LOOP):
        edges = scalar_edges[chunk_start : chunk_start + _EDGES_PER_LOOP]
        columns = (edges, starts[edges] - 1, ends[edges] - 1, scores[edges])
        for edge, previous_byte, last_byte, score in zip(
            *(column.tolist() for column in columns)
        ):
            if (path_score := score + scores_view[previous_byte]) > scores_view[
                last_byte
            ]:
                scores_view[last_byte], edges_view[last_byte] = path_score, edge
    return best_edges


def _viterbi_backtrack(offsets: np.ndarray, backpointers: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes reached via ``backpointers`` from each segment's last byte."""
    on_path = np.zeros(offsets[-1], bool)
    starts, positions = offsets[:-1], offsets[1:] - 1
    while len(positions) >= _FEWEST_IN_STEP:
        on_path[positions] = True
        positions = backpointers[positions]
        starts, positions = starts[positions >= starts], positions[positions >= starts]
    for start, position in zip(starts, positions):
        while position >= start:
            on_path[position] = True
            position = backpointers[position]
    return on_path


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of pieces with log scores, and one fallback id for each byte."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    inseparable: np.ndarray
    fallback_score: float

    @classmethod
    def of(
        cls, pieces: Sequence[str | int | None], scores: Sequence[float]
    ) -> "PieceModel":
        """Build a model from pieces and scores indexed by id.

        Each piece is a string with space markers, a byte value, or ``None`` for a control id.
        """
        byte_ids = {
            piece: id_ for id_, piece in enumerate(pieces) if isinstance(piece, int)
        }
        if sorted(byte_ids) != list(range(256)):
            raise ValueError(
                "the vocabulary needs a fallback piece for each of the 256 bytes"
            )
        surfaces, piece_ids = [b""] * len(pieces), {}
        for byte, id_ in byte_ids.items():
            surfaces[id_] = bytes([byte])
        # Adjacent byte pairs that occur within a character or a piece and must not be split.
        inseparable = np.zeros((256, 256), bool)
        inseparable[:, 0x80:0xC0] = True
        for id_, piece in enumerate(pieces):
            if isinstance(piece, str) and piece:
                surfaces[id_] = key = piece.replace(SPACE_MARKER, " ").encode()
                piece_ids[key] = id_
                inseparable[list(key[:-1]), list(key[1:])] = True
        scores = np.asarray(scores, float)
        return cls(
            DoubleArrayTrie.of(piece_ids),
            scores,
            pa.array([*surfaces, b""], pa.large_binary()),
            np.array([byte_ids[byte] for byte in range(256)], np.int32),
            inseparable.ravel(),
            scores[list(piece_ids.values())].min(initial=0) - _FALLBACK_PENALTY,
        )

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        """Load the vocabulary from a SentencePiece model file with byte fallback.

        The model type is read from the file. Unigram log scores are used as is. BPE models store
        negated merge ranks instead, which are converted to log probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=model_file)

        def read_piece(id_: int) -> str | int | None:
            if (
                processor.is_control(id_)
                or processor.is_unknown(id_)
                or processor.is_unused(id_)
            ):
                return None
            piece = processor.id_to_piece(id_)
            return int(piece[1:-1], 16) if processor.is_byte(id_) else piece

        pieces = [read_piece(id_) for id_ in range(len(processor))]
        scores = np.array([processor.get_score(id_) for id_ in range(len(processor))])
        if _read_model_type(processor.serialized_model_proto()) == _BPE:
            is_text_piece = np.array([isinstance(entry, str) for entry in pieces])
            scores[is_text_piece] = _zipf_log_scores(scores[is_text_piece])
        return cls.of(pieces, scores)

    def _lattice(self, data: np.ndarray, limits: np.ndarray):
        """Return ``(start, end, id, score)`` arrays for all piece matches and fallback bytes."""
        is_lead_byte = data & 0xC0 != 0x80
        char_starts = np.flatnonzero(is_lead_byte)
        starts, ends, ids = self.trie.matches(data, char_starts, limits[char_starts])
        byte_to_char = np.cumsum(is_lead_byte) - 1
        has_piece = np.zeros(len(char_starts), bool)
        has_piece[
            byte_to_char[starts[byte_to_char[starts] == byte_to_char[ends - 1]]]
        ] = True
        fallback_positions = np.flatnonzero(~has_piece[byte_to_char])
        return (
            np.concatenate([starts, fallback_positions]),
            np.concatenate([ends, fallback_positions + 1]),
            np.concatenate([ids, self.byte_ids[data[fallback_positions]]]),
            np.concatenate(
                [
                    self.scores[ids],
                    is_lead_byte[fallback_positions] * self.fallback_score,
                ]
            ),
        )

    def _best_paths(self, segments: pa.Array) -> pa.ListArray:
        """Return the Viterbi path of each non-empty segment; ties go to the longer last piece."""
        data, offsets = batches.from_binary(segments)
        starts, ends, ids, scores = self._lattice(
            data, offsets[1:][batches.offsets_to_row_indices(offsets)]
        )
        best_edges = _viterbi_forward(offsets, starts, ends, scores)
        on_path = _viterbi_backtrack(offsets, starts[best_edges] - 1)
        return batches.to_lists(
            ids[best_edges[on_path]], batches.lengths_to_offsets(on_path)[offsets]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to ids after prepending a space. Null or empty texts have no ids."""
        data, offsets = batches.from_binary(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
        offsets = offsets + batches.lengths_to_offsets(is_non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = batches.to_binary(data, boundaries).dictionary_encode()
        ids, id_offsets = batches.from_lists(
            self._best_paths(segments.dictionary).take(segments.indices)
        )
        return batches.to_lists(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, stripping the leading space added by encoding."""
        ids, offsets = batches.from_lists(lists)
        ids = ids.fill_null(-1).to_numpy()
        blank_id = len(self.scores)
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < blank_id), ids, blank_id)
        )
        data, byte_offsets = batches.from_binary(surfaces)
        texts = batches.to_binary(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts], "str"
        )


def encode_pieces(
    documents: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each row's full ``text`` and the byte fallback count ``n_byte_ids``.

    A null or empty text has no ids. Out-of-vocabulary characters and literal space markers fall
    back to their UTF-8 bytes. With ``verify``, the ids are decoded in the same task, and
    ``round_trip`` indicates whether the result matches the text. It is false for invalid UTF-8,
    which decodes to U+FFFD. Ties between segmentations are broken deterministically, so duplicate
    rows get identical ids. Output columns replace existing columns of the same name, and empty
    input returns no rows.
    """
    field_names = ["ids", "n_byte_ids", "round_trip"]

    @arrow_udf("ids array<int>, n_byte_ids long, round_trip boolean")
    def encode_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches.iter_bounded_slices(
            text_batches, batches.MAX_SLICE_VALUES // 2
        ):
            # Encode duplicates within a batch only once, such as the adjacent copies in a data mix.
            dictionary_array = batch.fill_null("").dictionary_encode()
            texts = dictionary_array.dictionary
            id_lists = model.encode(texts)
            ids, offsets = batches.from_lists(id_lists)
            fallback_counts = batches.row_sums(
                np.isin(ids.to_numpy(), model.byte_ids), offsets
            )
            round_trip = pa.nulls(len(texts), pa.bool_())
            if verify:
                round_trip = pc.equal(model.decode(id_lists), texts)
            results = pa.StructArray.from_arrays(
                [id_lists, pa.array(fallback_counts), round_trip], field_names
            )
            yield results.take(dictionary_array.indices)

    encoded = pack_row(documents, encoded=encode_udf(col("text").cast("string")))
    return unpack_row(
        encoded.select("row", "encoded.*"),
        *(field_names if verify else field_names[:2]),
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing any existing column of that name.

    A null ``ids`` array decodes to an empty string. Control ids, null elements and ids outside the
    vocabulary are skipped, and invalid UTF-8 bytes become U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, batches.iter_bounded_slices(id_batches))

    return unpack_row(pack_row(encoded, text=decode_udf(col("ids"))), "text")
