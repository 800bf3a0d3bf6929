"""Unicode normalisation of many texts at once. All texts are made up for the tests."""

import tracemalloc
import unicodedata

import pyarrow as pa

from jobsignal.functions import text


def test_few_texts_are_held_as_python_strings():
    texts = pa.array([None, "", *[f"{i} " + "e\u0302\u0301" * 3_000 for i in range(4_000)]])
    tracemalloc.start()
    got = text._nfc_batch.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(got) == len(texts) and got[:2].to_pylist() == [None, ""] and got[-1].as_py() == unicodedata.normalize("NFC", texts[-1].as_py())
    assert peak < texts.nbytes / 4
    assert text._differs_from_nfc_batch.func(texts).to_pylist() == [None, False] + [True] * 4_000


def test_few_texts_are_held_while_their_form_is_checked():
    texts = pa.array([f"{i} " + "ê" * 3_000 for i in range(4_000)])
    tracemalloc.start()
    got = text._differs_from_nfc_batch.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got.to_pylist() == [False] * len(texts)
    assert peak < texts.nbytes / 4
