"""Stream the raw bytes of arbitrarily large files to tasks, from any file system that Spark can read."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tripflow.sources import storage

_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
# The codec's config key, and its equivalent in the shaded Hadoop client that ships with Spark.
_EXTENSION_CONFIG_KEYS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def read_raw_lines(
    spark: SparkSession, path: str, extensions: Sequence[str]
) -> DataFrame:
    """Recursively read the files under `path` with the given extensions as binary rows, split on line feeds.

    Use `iter_file_streams` on the resulting batches to reassemble the files. Registering Hadoop's pass-through codec
    for an extension stops Spark from decompressing or splitting those files, so a single task receives all lines of a
    file, in order.
    """

    def read_extension(extension: str) -> DataFrame:
        codec_options = {
            "io.compression.codecs": _PASSTHROUGH_CODEC,
            **dict.fromkeys(_EXTENSION_CONFIG_KEYS, extension),
        }
        reader = spark.read.options(
            **codec_options, recursiveFileLookup=True, pathGlobFilter=f"*{extension}"
        )
        lines_df = reader.text(storage.literal_pattern(path), lineSep="\n")
        return lines_df.selectExpr(
            "_metadata.file_path", "_metadata.file_size", "binary(value) AS piece"
        )

    return reduce(DataFrame.union, map(read_extension, extensions))


def iter_file_streams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file's path and an iterator over its bytes, with one chunk per record batch.

    Consume a file's chunks before advancing to the next file.
    """
    for (uri, size), chunks in groupby(_iter_file_chunks(batches), itemgetter(0, 1)):
        yield unquote(uri), _reassemble_file(map(itemgetter(2), chunks), size)


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    for batch in batches:
        offsets = [0, *pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()]
        line_feed = pa.scalar(b"\n", batch["piece"].type)
        for start, chunk in zip(
            offsets,
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["piece"]), line_feed
            ),
        ):
            yield batch["file_path"][start].as_py(), batch["file_size"][
                start
            ].as_py(), chunk.as_py()


def _reassemble_file(chunks: Iterable[bytes], remaining_bytes: int) -> Iterator[bytes]:
    """Restore the line feed after each chunk. Only the file size indicates whether the last chunk had one."""
    for chunk in chunks:
        yield (chunk + b"\n")[:remaining_bytes]
        remaining_bytes -= len(chunk) + 1
