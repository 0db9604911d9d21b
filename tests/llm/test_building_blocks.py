from __future__ import annotations

import pickle
import subprocess
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradframe.llm.components import EDGE_SCHEMA, connected_components
from gradframe.llm.ngram_routing import FrequentContexts
from gradframe.llm.sharing import PickleByValue
from gradframe.llm.words import PLAIN_WORD, SPACED_WORD, WordBatch
from tests.llm.support import plain_words, reference_components, spaced_words, table
from tests.support import frames

TEXTS = st.lists(
    st.text("aAbé \t\n\x00.-_9\xa0😀", max_size=60), min_size=1, max_size=5
)


@given(TEXTS, st.sampled_from([(SPACED_WORD, spaced_words), (PLAIN_WORD, plain_words)]))
@settings(deadline=None)
def test_word_and_shingle_hashes_match_iff_values_match(texts, tokenizer_case):
    pattern, tokenize = tokenizer_case
    words = WordBatch(pa.array([text.encode() for text in texts]), pattern)
    expected = [tokenize(text) for text in texts]
    assert words.counts.tolist() == [len(row) for row in expected]
    actual = words.strings(np.arange(len(words))).to_pylist()
    assert [word.decode() for word in actual] == [
        word for row in expected for word in row
    ]
    for width in (1, 3):
        shingles = [
            tuple(row[start : start + width])
            for row in expected
            for start in range(len(row))
        ]
        hashes = words.shingles(width).tolist()
        assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_pickle_by_value_works_without_gradframe_installed():
    script = (
        "import pickle, sys; sys.modules['gradframe'] = None; "
        "table = pickle.load(sys.stdin.buffer); assert len(table.find(table.keys)[0]) == 3"
    )
    payload = pickle.dumps(PickleByValue(FrequentContexts(np.arange(3))))
    subprocess.run(
        [sys.executable, "-c", script], input=payload, check=True, timeout=60
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    ids = np.random.default_rng(0).permutation(900).tolist()
    edges = [*pairwise(ids[:300]), *((ids[300], node) for node in ids[300:600])]
    edges += [*zip(ids[600:750], ids[750:]), *pairwise(range(1000, 1200))]
    with frames.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result = connected_components(table(spark, edges, EDGE_SCHEMA))
    expected = reference_components({node for edge in edges for node in edge}, edges)
    frames.assert_rows(
        result, [(node, root) for node, root in expected.items() if node != root]
    )
