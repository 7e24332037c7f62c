"""Worker utilities: file writes are atomic, and the word cache never changes a result."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings, strategies

from tests.helpers import SimulatedCrash
from ticketloom.llm.words import WordCache, split_words
from ticketloom.llm.workers import new_file, prepare_workers


def test_arrow_batch_size_is_reduced_unless_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, "123456")
    prepare_workers(spark)
    assert spark.conf.get(config_key) == "123456"
    spark.conf.unset(config_key)
    prepare_workers(spark)
    assert spark.conf.get(config_key) == "8000000"


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    def read_visible_files():
        return {path.name: path.read_bytes() for path in tmp_path.glob("[!_]*")}

    with pytest.raises(SimulatedCrash), new_file(f"file:{tmp_path}/part") as sink:
        sink.write(b"half")
        raise SimulatedCrash
    assert read_visible_files() == {}
    for _ in range(2):
        with new_file(f"file:{tmp_path}/part") as sink:
            sink.write(b"whole")
    assert read_visible_files() == {"part": b"whole"}


@settings(deadline=None, derandomize=True)
@given(strategies.lists(strategies.lists(strategies.text("abé", max_size=3))))
def test_word_cache_is_correct_despite_collisions_and_resets(batches):
    cached_upper = WordCache(pc.utf8_upper, max_bytes=100, slots=4)
    for words in batches:
        assert cached_upper(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]


@settings(deadline=None, derandomize=True)
@given(strategies.lists(strategies.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0")))
def test_splits_words_on_ascii_whitespace_only(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    actual = [
        words[start:stop].cast(pa.binary()).to_pylist()
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [text.encode().split() for text in texts]
