"""Build fill-in-the-middle (FIM) samples (Bavarian et al., 2022) by rotating bytes in place.

A text is split at two token boundaries into prefix, middle and suffix, and a sentinel is inserted
before each part. One rotation then moves the suffix before the middle (form `psm`) or to the front
(`spm`). A rotation is implemented as three reversals and is undone by the inverse rotation.
"""

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.llm.corpus import unique_column_name
from tabloom.llm.texts import Texts, split_batches
from tabloom.plans.shipping import ship_package

PLAIN, PSM, SPM = "plain", "psm", "spm"

_SAMPLE_SCHEMA = "n_tokens bigint, form string, prefix_chars bigint, middle_chars bigint, sample binary"
_SAMPLE_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "sample": pa.binary(),
    }
)
# The non-leading bytes of a multi-byte UTF-8 sequence.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class InfillingConfig:
    """The seed, sampling rates and sentinels of the FIM transformation.

    `percent` of the texts are transformed, and `spm_percent` of those use the suffix-first form.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self) -> None:
        """Reject sentinels that could produce a false match once inserted into a text."""
        for (i, sentinel), (j, other) in product(enumerate(self.sentinels), repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or (i != j and sentinel in other):
                raise ValueError("no sentinel may hold or overlap itself or another")

    @property
    def sentinels(self) -> tuple[bytes, bytes, bytes]:
        return (
            self.prefix_mark.encode(),
            self.middle_mark.encode(),
            self.suffix_mark.encode(),
        )

    def rearrange(self, key: str, text: bytearray, token_ends: np.ndarray) -> tuple:
        """Convert a text to a sample in place; return its form and prefix and middle lengths."""
        digest = hashlib.sha256(f"{self.seed}:{key}".encode()).digest()
        *split_draws, rate_draw, form_draw = struct.unpack_from(">4I", digest)
        prefix, middle, suffix = self.sentinels
        has_sentinel = prefix in text or middle in text or suffix in text
        if not text or has_sentinel or rate_draw % 100 >= self.percent:
            return PLAIN, None, None

        split_points = sorted(draw % (len(token_ends) + 1) for draw in split_draws)
        start, end = (
            int(token_ends[count - 1]) if count else 0 for count in split_points
        )
        lengths = _count_code_points(text[:start]), _count_code_points(text[start:end])
        for pos, sentinel in ((end, suffix), (start, middle), (0, prefix)):
            text[pos:pos] = sentinel
        form = SPM if form_draw % 100 < self.spm_percent else PSM
        middle_pos = len(prefix) + start
        suffix_pos = len(prefix) + len(middle) + end
        rotate(text, 0 if form == SPM else middle_pos, suffix_pos)
        return form, *lengths

    def restore(self, sample: bytearray, form: str | None) -> bool:
        """Restore the original text in place; return False if the sample doesn't match `form`."""
        if form not in (PSM, SPM):
            return form == PLAIN
        prefix, middle, suffix = self.sentinels
        prefix_pos, middle_pos, suffix_pos = map(sample.find, self.sentinels)
        if form == SPM and 0 == suffix_pos < prefix_pos < middle_pos:
            rotate(sample, 0, prefix_pos)
        elif form == PSM and 0 == prefix_pos < suffix_pos < middle_pos:
            rotate(sample, suffix_pos, middle_pos)
        else:
            return False
        for sentinel in (suffix, middle, prefix):
            pos = sample.find(sentinel)
            del sample[pos : pos + len(sentinel)]
        return True


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the FIM columns `sample`, `form`, `n_tokens`, `prefix_chars` and `middle_chars`.

    A token is a word with its leading whitespace, or the text's trailing whitespace. Split points
    and form are derived from a hash of the seed and the id, so they are deterministic across
    duplicate rows, retries and reruns. Equal split points give an empty middle. Null ids and texts
    are treated as empty strings. Texts that are empty or contain a sentinel stay `plain`, and
    `plain` rows have null `prefix_chars` and `middle_chars`.

    Requires no shuffle and runs in time linear in the text length. Other columns are preserved,
    unless they share a name with an output column and are overwritten. Empty input gives no rows.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(_SAMPLE_SCHEMA)
    def sample(keys: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(list(_generate_samples(config, keys, texts)), _SAMPLE_TYPE)

    key = F.coalesce(as_column(id_column).cast("string"), F.lit(""))
    temp_column = unique_column_name(docs, "made")
    columns = {field.name: F.col(temp_column)[field.name] for field in _SAMPLE_TYPE}
    columns["sample"] = columns["sample"].cast("string")
    with_samples = docs.withColumn(
        temp_column, sample(key, as_column(text_column).cast("binary"))
    )
    return with_samples.withColumns(columns).drop(temp_column)


def restore_texts(
    samples: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    output_column: str = "restored",
) -> DataFrame:
    """Add a column with the exact original text, reconstructed from `sample` and `form` alone.

    The result is null if the sample is null or doesn't match its form.
    """
    ship_package(samples.sparkSession)

    @F.arrow_udf("binary")
    def restore(encoded: pa.Array, forms: pa.Array) -> pa.Array:
        def restore_row(sample: bytes | None, form: str | None) -> bytearray | None:
            text = bytearray(sample or b"")
            return text if sample is not None and config.restore(text, form) else None

        return pa.array(
            list(map(restore_row, encoded.to_pylist(), forms.to_pylist())), pa.binary()
        )

    return samples.withColumn(
        output_column, restore(F.col("sample").cast("binary"), "form").cast("string")
    )


def rotate(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap `buffer[start:pivot]` and `buffer[pivot:]` in place using three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:pivot], view[pivot:], view[start:]):
        block[:] = block[::-1]


def _generate_samples(
    config: InfillingConfig, keys: pa.Array, texts: pa.Array
) -> Iterator[tuple]:
    for chunk in split_batches([pa.record_batch({"key": keys, "text": texts})]):
        packed = Texts.of(chunk["text"])
        words = packed.words()
        data = memoryview(packed.data)
        for row, (key, size) in enumerate(
            zip(chunk["key"].to_pylist(), packed.sizes.tolist())
        ):
            start = packed.offsets[row]
            token_ends = words.ends[words.offsets[row] : words.offsets[row + 1]] - start
            if size > (token_ends[-1] if len(token_ends) else 0):
                token_ends = np.append(token_ends, size)
            text = bytearray(data[start : start + size])
            yield len(token_ends), *config.rearrange(key, text, token_ends), text


def _count_code_points(encoded: bytearray) -> int:
    return len(encoded.translate(None, _UTF8_CONTINUATION_BYTES))
