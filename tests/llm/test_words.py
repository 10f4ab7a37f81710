import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.batches import align_batches_to_groups
from starsift.llm.words import NON_SPACE, hash_words, shingles

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\n\0", max_size=30), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    expected = []
    for words in ((text or "").encode().split() for text in texts):
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        expected.append([tuple(words[start : start + width]) for start in starts])
    sliced = pa.array(["before", *texts], pa.string())[1:]
    hashes = shingles(hash_words(sliced, NON_SPACE), width)
    assert hashes.sizes.tolist() == [len(doc) for doc in expected]
    all_shingles = [shingle for doc in expected for shingle in doc]
    hash_values = hashes.values.tolist()
    assert (
        len(set(zip(all_shingles, hash_values)))
        == len(set(all_shingles))
        == len(set(hash_values))
    )


def test_word_hash_uses_every_byte_and_ignores_adjacent_words():
    words = ["a" * length for length in range(1, 27)]
    words += [f"{word[:i]}b{word[i + 1 :]}" for word in words for i in range(len(word))]
    hashes = hash_words(pa.array([" ".join(words)]), NON_SPACE).values.tolist()
    assert hashes == [
        hash_words(pa.array([word]), NON_SPACE).values.item() for word in words
    ]
    assert len(set(hashes)) == len(words)


def test_aligned_batches_do_not_split_groups():
    keys = np.repeat([1, 2, 3, 4], [1, 9, 2, 5])
    batches = [
        pa.record_batch({"key": chunk}) for chunk in np.split(keys, [3, 3, 6, 12])
    ]
    groups = [
        group.tolist()
        for batch, bounds in align_batches_to_groups(batches, ["key"])
        for group in np.split(batch["key"].to_numpy(), bounds[1:-1])
    ]
    assert groups == [[1], [2] * 9, [3] * 2, [4] * 5]
