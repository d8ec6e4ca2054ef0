"""Encode documents as SentencePiece ids and decode ids back to text.

Nearly all words in a corpus are duplicates, so the lattice is built for distinct words only:

1. Hash-partition documents into compressed blocks of bounded size.
2. Extract each block's distinct words, so even frequent words are emitted only once per block.
3. Compute each word's ids with `segment_words` and shuffle them to the blocks that contain it.
4. Encode each block's documents using its own word-to-ids lookup table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, ShortType, StructField, StructType

from hoopmart.llm.arrays import (
    ROW_BYTES,
    MAX_BATCH_BYTES,
    batch_slices,
    find_equal_runs,
    lengths_to_offsets,
    sanitize_text,
    returns_memory,
    text_batch_slices,
)
from hoopmart.llm.documents import with_derived_columns
from hoopmart.llm.piece_lattice import segment_words
from hoopmart.llm.piece_model import SPACE_MARK, PieceModel
from hoopmart.session import get_shuffle_partitions

MAX_WORD_CHARS = 2048

# The first code point outside Latin-1.
_SEPARATOR = "\u0100"
# Each word is segmented once per group of this many blocks, which bounds its list of block ids.
_BLOCKS_PER_WORD = 1024
# Exploding words into edges grows the data about 30x, so the lattice stage needs extra tasks.
_LATTICE_TASKS_PER_PARTITION = 5


def encode(
    docs: DataFrame, model: PieceModel, block_bytes: int = 16 << 20
) -> DataFrame:
    """Replace `text` with token `ids` that match the SentencePiece library's output.

    Text is split into words at positions that no piece can span. Words longer than
    `MAX_WORD_CHARS` code points, such as a long run of one letter, are split regardless. They
    still decode exactly, but their ids can differ from the library's from the split onwards.

    Null or empty text produces no ids. Text is never truncated, and all rows and other columns are
    preserved regardless of `doc_id`. Tasks hold one block of about `block_bytes` of text at a time.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    passthrough = struct("*").dropFields("text").alias("others")
    rows = docs.drop("ids").select(passthrough, sanitize_text("text").alias("text"))
    total_bytes = rows.select(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_blocks = max(total_bytes // block_bytes + 1, n_partitions)
    splitter = _WordSplitter(
        model.normalizer(), pa.array(model.surfaces), *model.adjacency()
    )

    block_id = pmod(xxhash64("others.doc_id", "text"), lit(n_blocks)).cast("int")
    blocks = (
        rows.withColumn("block", block_id)
        .mapInArrow(
            lambda batches: map(_compress_blocks, batches), "block int, rows binary"
        )
        .repartitionById(n_blocks, "block")
    )
    word_key = ["word", "block_group"]
    words = (
        blocks.groupBy("block")
        .applyInArrow(
            lambda block: splitter.list_words(block), "word string, block int"
        )
        .withColumn("block_group", expr(f"block DIV {_BLOCKS_PER_WORD}"))
        .repartition(_LATTICE_TASKS_PER_PARTITION * n_partitions, *word_key)
        .groupBy(*word_key)
        .agg(collect_list("block").alias("blocks"))
    )
    ids_type = ArrayType(
        ShortType() if len(model.surfaces) <= 1 << 15 else IntegerType()
    )
    encoded_words = (
        segment_words(words, model, word_key)
        .withColumn("ids", col("ids").cast(ids_type))
        .selectExpr("explode(blocks) AS block", "ids")
        .repartitionById(n_blocks, "block")
    )
    output_schema = StructType([rows.schema["others"], StructField("ids", ids_type)])
    # The UDF receives timestamps in the session time zone but must return them in UTC.
    arrow_schema = to_arrow_schema(output_schema)

    def encode_block(block: pa.Table, word_encodings: pa.Table) -> pa.Table:
        return splitter.spell_out(block, word_encodings).cast(arrow_schema)

    return (
        blocks.groupBy("block")
        .cogroup(encoded_words.groupBy("block"))
        .applyInArrow(encode_block, output_schema)
        .select("others.*", col("ids").cast("array<int>"))
    )


def decode(encoded_docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `text` column.

    This is the inverse of `encode` up to the model's normalisation, which treats U+2581 as a space.
    Null or empty `ids` decode to an empty string, and control ids are skipped. Null ids, ids outside
    the vocabulary and invalid byte sequences decode to U+FFFD.
    """
    # Pieces can be single bytes, so concatenate them as Latin-1, where every byte is valid.
    vocab_string = _SEPARATOR.join(
        surface.decode("latin-1") for surface in model.surfaces
    )
    vocab = split(lit(vocab_string), _SEPARATOR)
    unknown = "\ufffd".encode().decode("latin-1")
    joined = array_join(
        transform("ids", lambda piece_id: get(vocab, piece_id)), "", unknown
    )
    escaped_text = sanitize_text(F.encode(joined, "ISO-8859-1").cast("string"))

    def restore_spaces(text: Column) -> dict[str, Column]:
        has_prefix = text.startswith(SPACE_MARK) & lit(model.adds_prefix)
        without_prefix = when(has_prefix, substr(text, lit(2))).otherwise(text)
        return {"text": replace(without_prefix, lit(SPACE_MARK), lit(" "))}

    return with_derived_columns(encoded_docs, escaped_text, restore_spaces)


@returns_memory
def _compress_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise the batch into one compressed Arrow IPC stream per block."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    block_ids = batch["block"].to_numpy()
    rows = batch.drop_columns("block")
    order = np.argsort(block_ids)
    starts, _ = find_equal_runs(block_ids[order])

    def compress_rows(indices: np.ndarray) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows.take(indices))
        return sink.getvalue().to_pybytes()

    payloads = list(map(compress_rows, np.split(order, starts[1:])))
    return pa.record_batch({"block": block_ids[order[starts]], "rows": payloads})


def _decompress_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Decompress a block and yield its rows in batches of bounded size."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for chunk in batch_slices(
        pc.binary_length(block["rows"]).to_numpy(), MAX_BATCH_BYTES
    ):
        streams = (payload.as_buffer() for payload in block["rows"][chunk])
        rows = pa.concat_batches(
            [
                pa.ipc.open_stream(stream, options=options).read_next_batch()
                for stream in streams
            ]
        )
        yield from (rows[row_slice] for row_slice in text_batch_slices(rows["text"]))


@dataclass(frozen=True)
class _WordSplitter:
    """Pre-tokeniser that splits a block's documents into words."""

    normalize: Callable[[str], str]
    surfaces: pa.Array
    classes: np.ndarray
    joined: np.ndarray

    @returns_memory
    def list_words(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct words, sorted to improve shuffle compression."""
        dictionaries = pa.chunked_array(
            [words.dictionary for _, _, words in self._open(block)]
        )
        distinct = dictionaries.unique().sort()
        return pa.table(
            {"word": distinct, "block": pa.repeat(block["block"][0], len(distinct))}
        )

    @returns_memory
    def spell_out(self, block: pa.Table, word_encodings: pa.Table) -> pa.Table:
        """Return the block's rows with `text` replaced by the concatenated `ids` of its words."""
        batches = list(self._open(block))
        ids_by_word = word_encodings["ids"].combine_chunks()
        # Reconstruct each word from its ids to avoid shuffling the word itself.
        offsets = lengths_to_offsets(ids_by_word.value_lengths().to_numpy())
        pieces = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(ids_by_word.flatten())
        )
        keys = pa.concat_arrays([words.dictionary for _, _, words in batches])
        lookup_idx = pc.index_in(keys, pc.binary_join(pieces, b"").cast(pa.string()))
        encoded = []
        for batch, doc_offsets, words in batches:
            piece_ids = ids_by_word.take(lookup_idx.take(words.indices))
            ids = pa.ListArray.from_arrays(
                piece_ids.offsets.take(doc_offsets), piece_ids.values
            )
            encoded.append(batch.append_column("ids", ids))
            lookup_idx = lookup_idx[len(words.dictionary) :]
        return pa.Table.from_batches(encoded)

    def _open(
        self, block: pa.Table
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.DictionaryArray]]:
        """Yield (rows without `text`, document offsets into words, words) for each batch."""
        for batch in _decompress_block(block):
            doc_offsets, words = self._split(
                list(map(self.normalize, batch["text"].to_pylist()))
            )
            yield batch.drop_columns("text"), doc_offsets, words.dictionary_encode()

    def _split(self, texts: list[str]) -> tuple[np.ndarray, pa.Array]:
        chars = "".join(texts)
        classes = self.classes.take(
            np.frombuffer(chars.encode("utf-32-le"), np.int32), mode="clip"
        )
        text_starts = lengths_to_offsets(np.array([len(text) for text in texts]))
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = ~self.joined.take(
            classes[:-1] * len(self.joined) + classes[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        for word_idx in np.flatnonzero(np.diff(boundaries) > MAX_WORD_CHARS):
            is_boundary[
                boundaries[word_idx] : boundaries[word_idx + 1] : MAX_WORD_CHARS
            ] = True
        boundaries = np.flatnonzero(is_boundary)

        utf8_bytes = chars.encode() + b"\0"
        char_starts = np.flatnonzero(np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80)
        offsets = pa.py_buffer(char_starts[boundaries].astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, offsets, pa.py_buffer(utf8_bytes)
        )
        return np.searchsorted(boundaries, text_starts), words
