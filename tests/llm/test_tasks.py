import time

import pyarrow as pa

from tillflow.llm import tasks


def test_split_batches_splits_on_row_boundaries_and_preserves_all_rows():
    texts = [None, b"", b"x" * 3_000_000, *[b"y" * 400_000] * 7]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.binary())})
        for values in (texts, [])
    ]
    chunks = [
        batch["text"].to_pylist() for batch in tasks.split_batches(batches, "text")
    ]
    assert sum(chunks, []) == texts
    assert all(
        chunk and sum(len(text or b"") for text in chunk[:-1]) < 2**20
        for chunk in chunks
    )


def test_worker_cache_reuses_object_until_idle_timeout(monkeypatch):
    factory_calls = []

    def run_task() -> None:
        with tasks.kept_between_tasks(factory_calls.append, "tokenizer"):
            pass

    monkeypatch.setattr(tasks, "_IDLE_SECONDS", 0.5)
    run_task()
    run_task()
    assert len(factory_calls) == 1
    time.sleep(1.5)
    run_task()
    assert len(factory_calls) == 2
