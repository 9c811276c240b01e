import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from corpus_builder import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_texts,
    with_conflicting_columns,
)
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm import jobs, simple8b
from tillflow.llm.__main__ import main
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.word_cache import load_tokenizer, packed

RUNS = st.lists(
    st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 7, 250, 1100])), max_size=8
)


@settings(deadline=None)
@given(RUNS, st.floats(0, 1), st.floats(0, 1))
def test_simple8b_round_trips_any_id_range(runs, fraction_a, fraction_b):
    rng = np.random.default_rng(0)
    ids = np.array(
        [value for bits, count in runs for value in rng.integers(0, 2**bits, count)],
        np.uint32,
    )
    start, end = sorted(
        int(fraction * len(ids)) for fraction in (fraction_a, fraction_b)
    )
    encoded = simple8b.encode(ids)
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    assert simple8b.decode(encoded, start, end).tolist() == ids[start:end].tolist()


def test_simple8b_packs_max_ids_per_word_and_escapes_outliers():
    ids = np.full(simple8b.IDS_PER_BLOCK, 100)
    ids[3] = 2**32 - 1
    encoded = simple8b.encode(ids)
    words = np.frombuffer(encoded.words, "<u8").tolist()
    assert len(words) == simple8b.IDS_PER_BLOCK // 8
    assert words[0] == 8 << 60 | sum(100 << 7 * slot for slot in range(8) if slot != 3)
    assert encoded.escapes == packed([3, 2**32 - 1])


def test_simple8b_decode_rejects_truncated_words():
    encoded = simple8b.encode(np.arange(2000))
    with pytest.raises(ValueError, match="offsets"):
        simple8b.decode(encoded._replace(words=encoded.words[:-8]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, as_on_a_cluster, tokenizer_file, output, name
):
    tokenizer_path = tokenizer_file.with_name(name)
    rows = [
        (None, "no id"),
        (-5, generate_prose(1, 200_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    write_token_files(
        with_conflicting_columns(documents(spark, rows[::-1]), "part", "words"),
        output,
        7,
        str(tokenizer_path),
    )

    tokenizer = load_tokenizer(tokenizer_path.read_text())
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for _, text in rows
    ]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(packed, token_ids),
    )
    assert list(
        map(tuple, read_token_files(spark, output).orderBy("start").collect())
    ) == list(expected)
    parts = [
        pq.read_table(path)["doc_ids"].to_pylist()
        for path in sorted(Path(output, "segments").glob("*.parquet"))
    ]
    assert [doc_id for part in parts for segment in part for doc_id in segment] == [
        doc_id for doc_id, _ in rows
    ]


def test_write_token_files_accepts_empty_input_and_refuses_to_overwrite(spark, output):
    write_token_files(documents(spark, {}), output, 1)
    assert read_token_files(spark, output).count() == 0
    with pytest.raises(OSError):
        write_token_files(documents(spark, {}), output, 1)


def test_cli_packs_sample_tokens(spark, sample_dir, tokenizer, tmp_path, output):
    main(
        [
            jobs.packed_tokens.__name__,
            "--input",
            sample_dir,
            "--output",
            output,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    expected, start = [], 0
    for doc_id, text in sorted(read_stored_texts(sample_dir).items()):
        token_ids = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            jobs.EOS_TOKEN_ID,
        ]
        expected.append((doc_id, start, len(token_ids), zlib.crc32(packed(token_ids))))
        start += len(token_ids)
    assert (
        sorted(map(tuple, spark.read.parquet(str(tmp_path / "result")).collect()))
        == expected
    )
