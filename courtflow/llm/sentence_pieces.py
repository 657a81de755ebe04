"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks.

No piece spans a word and the following space marker, so a text's token ids are the concatenated ids of
its marker-prefixed words. Each distinct word in the corpus is therefore tokenized only once.
"""

from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtflow.llm.chunk_table import BLOCK_BYTES, Block, ChunkedCorpus
from courtflow.llm.kernels.arrays import (
    as_binary,
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    slices_by_size,
    text_slices,
)
from courtflow.llm.kernels.splitting import SplitResult, split_at_boundaries

_SPACE_MARKER = "▁"
# Limits how much text, or how many ids, are converted to Python objects at a time.
_SLICE_SIZE = 2**19


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row, matching SentencePiece on the full text without BOS or EOS.

    Null or empty text produces no ids. Null and duplicate document ids are preserved. If ``round_trip``
    is set, a ``decoded`` column holds the text that :func:`decode_pieces` would return for the ids.
    """
    model = Path(model_file).read_bytes()
    id_type = _validate_model(SentencePieceProcessor(model_proto=model))
    corpus = ChunkedCorpus(docs, _split_words, block_bytes)
    return corpus.join_back(
        corpus.compute(partial(_encode_chunks, model, id_type)),
        partial(_concat_chunk_ids, id_type, model if round_trip else None),
        "doc_id bigint, ids array<int>" + (", decoded string" if round_trip else ""),
    )


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Decode an array of token ids with SentencePiece. A null array decodes to an empty string."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        return _decode(
            SentencePieceProcessor(model_proto=model),
            id_lists.flatten().to_numpy(),
            offsets,
        )

    return decode(F.array_compact(ids))


def _validate_model(processor: SentencePieceProcessor) -> np.dtype:
    """Check that the model can tokenize words independently, and return the smallest dtype that fits its ids."""
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if (
        any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces)
        or processor.normalize("a b") != "▁a▁b"
    ):
        raise ValueError(
            "The model must mark the start of every word, and have no piece that spans two words."
        )
    return np.min_scalar_type(len(pieces) - 1)


def _split_words(texts: pa.Array) -> SplitResult:
    """Split texts into words with their leading spaces, prepending the space that the model would add to a text."""
    texts = as_binary(texts)
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, b""), b"", b" "), texts, b""
    )
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, ord(" ")] = True
    # Don't split runs of markers, which can form one piece. The text may also contain a literal marker.
    is_boundary[[ord(" "), _SPACE_MARKER.encode()[-1]]] = False
    return split_at_boundaries(prefixed, is_boundary)


def _encode_chunks(
    model: bytes, id_type: np.dtype, chunks: pa.BinaryArray
) -> pa.BinaryArray:
    processor = SentencePieceProcessor(model_proto=model)
    encoded = []
    # The model restores the leading space stripped from each chunk, unless the rest of the chunk is empty.
    trailing_space_ids = processor.encode("a ")[len(processor.encode("a")) :]
    for batch in text_slices(chunks, _SLICE_SIZE):
        words = (
            pc.binary_replace_slice(batch, 0, 1, b"")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = [
            word_ids if word else trailing_space_ids
            for word, word_ids in zip(words, processor.encode(words, num_threads=1))
        ]
        encoded.append(
            binary_array(
                np.fromiter(chain.from_iterable(ids), id_type),
                lengths_to_offsets(list(map(len, ids))),
            )
        )
    return pa.concat_arrays(encoded)


def _concat_chunk_ids(
    id_type: np.dtype, decoding_model: bytes | None, block: Block
) -> pa.Table:
    processor = (
        SentencePieceProcessor(model_proto=decoding_model) if decoding_model else None
    )
    batches = []
    for row_slice in slices_by_size(np.diff(block.offsets) + 1, _SLICE_SIZE // 4):
        offsets = block.offsets[row_slice.start : row_slice.stop + 1]
        data, byte_offsets = byte_view(
            block.values.take(block.codes[offsets[0] : offsets[-1]])
        )
        ids = data.view(id_type).astype(np.int32)
        offsets = byte_offsets[offsets - offsets[0]] // id_type.itemsize
        columns = {"doc_id": block.doc_ids[row_slice], "ids": list_array(ids, offsets)}
        if processor is not None:
            columns["decoded"] = _decode(processor, ids, offsets)
        batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(batches)


def _decode(
    processor: SentencePieceProcessor, ids: np.ndarray, offsets: np.ndarray
) -> pa.StringArray:
    texts = (
        processor.decode(ids[start:end].tolist()) if end > start else ""
        for start, end in pairwise(offsets)
    )
    return pa.array(texts, pa.string())
