"""SentencePiece encoding and decoding of a column, with no shuffle."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size
from sentencepiece import SentencePieceProcessor

from casetrail.llm.batches import (
    strings_to_bytes,
    decode_code_points,
    map_texts,
    is_character_start,
    bytes_to_strings,
)
from casetrail.llm.piece_model import (
    NO_PIECE,
    WORD_MARK,
    Lattice,
    BpeMergeScorer,
    PieceModel,
    UnigramScorer,
)
from casetrail.llm.viterbi import StreamingViterbi


class PieceCodec:
    """SentencePiece-compatible tokenizer based on a streaming Viterbi search.

    Token ids match SentencePiece with one exception: if the model does not normalize text, U+2581
    is not treated as a space. With byte fallback, every text then round-trips exactly.
    """

    def __init__(self, model: PieceModel):
        self._model, self._lattice = model, Lattice(model)
        self._spellings = pa.array(model.spellings)
        self._gains = BpeMergeScorer(model) if model.is_bpe else UnigramScorer(model)
        longest_first = sorted(map(str.encode, model.symbols), key=len, reverse=True)
        self._symbols = re.compile(b"|".join(map(re.escape, longest_first)))
        self._never_adjacent = np.tile(is_character_start(np.arange(256)), 256)
        for piece in map(str.encode, model.ids):
            self._never_adjacent[[a << 8 | b for a, b in zip(piece, piece[1:])]] = False

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text has no ids."""
        return map_texts(self.encode_batch, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, treating null as an empty array.

        Control ids are skipped, null or out-of-vocabulary ids decode to the model's unknown-token
        string, and invalid UTF-8 bytes decode to U+FFFD.
        """
        return make_valid_utf8(
            arrow_udf(self.decode_batch, "binary")(ids).cast("string")
        )

    def encode_verified(self, text: Column | str) -> Column:
        """Return a struct of `ids` and `round_trip`, which is true if they decode to the input."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            round_trip = pc.equal(self.decode_batch(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        return map_texts(encode_and_verify, text, "ids array<int>, round_trip boolean")

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unknown
        )
        data, offsets = strings_to_bytes(self._spellings.take(ids))
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = bytes_to_strings(data, offsets[np.append(0, ends)], pa.binary())
        stripped = pc.binary_replace_slice(texts, 0, int(self._model.adds_space), "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts, searching each distinct run only once. Texts are split into runs
        between characters that are never adjacent in a piece, since all paths converge there.
        """
        data, offsets = strings_to_bytes(self._normalize(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        if self._model.symbols:
            self._isolate_symbols(data.tobytes(), offsets, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        runs = bytes_to_strings(data, boundaries).dictionary_encode()
        ids = self._encode_runs(runs.dictionary).take(runs.indices)
        id_offsets = ids.offsets.take(np.searchsorted(boundaries, offsets))
        id_lists = pa.ListArray.from_arrays(id_offsets, ids.values)
        return (
            self._merge_unknown(id_lists) if self._model.byte_ids is None else id_lists
        )

    def _isolate_symbols(
        self, data: bytes, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Update `is_boundary` in place so that each user-defined symbol is a separate run."""
        for start, end in pairwise(offsets):
            for symbol in self._symbols.finditer(data, start, end):
                is_boundary[symbol.start() : symbol.end()] = False
                is_boundary[symbol.start()] = is_boundary[symbol.end()] = True

    def _merge_unknown(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown tokens within a text into one."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_unknown = ids == self._model.unknown
        repeats = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        new_offsets = offsets - np.searchsorted(repeats, offsets)
        return pa.ListArray.from_arrays(new_offsets, np.delete(ids, repeats))

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._model.normalizer:
            normalize = SentencePieceProcessor(
                model_proto=self._model.normalizer
            ).normalize
            normalized = pa.array(map(normalize, texts.to_pylist()), pa.string())
            return pc.replace_substring(normalized, WORD_MARK, " ")
        prefixed = pc.binary_replace_slice(texts, 0, 0, " " * self._model.adds_space)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        data, offsets = strings_to_bytes(runs)
        is_lead_byte = is_character_start(data)
        char_offsets = np.append(0, np.cumsum(is_lead_byte))
        best_path = StreamingViterbi(
            self._lattice, self._gains, decode_code_points(data), char_offsets[offsets]
        ).run()[char_offsets[1:] - 1]
        ids = np.where(is_lead_byte, best_path, NO_PIECE)
        if self._model.byte_ids is not None:
            ids = np.where(
                best_path == self._model.unknown, self._model.byte_ids[data], ids
            )
        positions = np.flatnonzero(ids != NO_PIECE)
        encoded = pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets), ids[positions]
        )
        if not (symbols := self._model.symbols):
            return encoded
        symbol_ids = pa.array(
            [[piece_id] for piece_id in symbols.values()], encoded.type
        )
        return pc.coalesce(
            symbol_ids.take(pc.index_in(runs, pa.array(list(symbols)))), encoded
        )


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return `doc_id, ids, n_ids, round_trip` for every row of `docs`, including duplicates.

    Null text is treated as empty.
    """
    encoded = docs.select("doc_id", codec.encode_verified("text").alias("encoded"))
    n_ids = size("encoded.ids").cast("bigint").alias("n_ids")
    return encoded.select("doc_id", "encoded.ids", n_ids, "encoded.round_trip")
