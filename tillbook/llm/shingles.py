"""Word shingling, sketching and pairwise similarity checks within small groups. Runs on the executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.tasks import SLICE_BYTES, as_bytes, byte_lengths, slice_by_size
from tillbook.llm.words import split_words

NUM_MINHASHES = 128
MINHASH_BYTES = 2
SKETCH_SCHEMA = "n_shingles long, digest binary, minhashes binary, bitmap binary"
_EDGE_ARROW_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})

PAIRS_PER_BATCH = 1 << 19
SHINGLES_PER_BATCH = 1 << 10


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


# Shingle hashes are already uniform, so multiplying them by an odd number is as good as a random permutation.
_PERMUTATIONS = (_mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)[:, None]


def _build_shingle_set(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    width = min(shingle_words, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, width):
        shingles = _mix64(shingles) + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(_mix64(shingles))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text with too few words forms one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
    )
    return [
        _build_shingle_set(word_hashes, shingle_words)
        for word_hashes in words.by_text(vocab_hashes[words.codes])
    ]


def _compute_minhashes(shingles: np.ndarray) -> bytes:
    keys = shingles.astype(np.uint32)
    signature = np.full(NUM_MINHASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), SHINGLES_PER_BATCH):
        np.minimum(
            signature,
            (_PERMUTATIONS * keys[start : start + SHINGLES_PER_BATCH]).min(axis=1),
            out=signature,
        )
    return signature.astype(f"<u{MINHASH_BYTES}").tobytes()


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap filter sized at two to four bits per shingle (Sandes, Teodoro and Melo, 2020).

    Each shingle flips one bit. Shared shingles cancel, so the Hamming distance between two bitmaps is a lower bound
    on the size of their sets' symmetric difference.
    """
    num_bits = max(256, 2 << len(shingles).bit_length())
    return np.packbits(
        np.bincount((shingles & (num_bits - 1)).astype(np.int64), minlength=num_bits)
        & 1
    ).tobytes()


def sketch(shingle_words: int, texts: pa.Array) -> pa.StructArray:
    """Compute a `SKETCH_SCHEMA` struct per text. Equal shingle sets share a sketch, identified by a 128-bit digest."""
    shingle_sets = build_shingle_sets(texts, shingle_words)
    fields = [
        pa.array(map(func, shingle_sets), pa.binary())
        for func in (xxhash.xxh3_128_digest, _compute_minhashes, _build_bitmap)
    ]
    sizes = pa.array(map(len, shingle_sets), pa.int64())
    return pa.StructArray.from_arrays(
        [sizes, *fields], ["n_shingles", "digest", "minhashes", "bitmap"]
    )


def _compute_hamming_distances(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Hamming distance of each bitmap pair after XOR-folding the longer to the length of the shorter."""
    widths = np.fromiter(map(len, bitmaps), np.int64) // 8
    row_idx = np.argsort(np.argsort(-widths, kind="stable"))
    pair_widths = np.minimum(widths[left], widths[right])
    distances = np.zeros(len(left), np.int64)
    folded = np.empty((0, widths.max()), np.uint64)
    for width in np.unique(widths)[::-1]:
        folded = np.bitwise_xor.reduce(
            folded.reshape(-1, folded.shape[1] // width, width), axis=1
        )
        folded = np.vstack(
            [
                folded,
                np.frombuffer(b"".join(bitmaps[widths == width]), np.uint64).reshape(
                    -1, width
                ),
            ]
        )
        pairs = np.flatnonzero(pair_widths == width)
        for chunk in np.array_split(pairs, 1 + len(pairs) * width // PAIRS_PER_BATCH):
            distances[chunk] = np.bitwise_count(
                folded[row_idx[left[chunk]]] ^ folded[row_idx[right[chunk]]]
            ).sum(axis=1)
    return distances


class Groups(NamedTuple):
    """A batch of bounded-size groups with their members flattened into one array."""

    members: pa.StructArray
    sizes: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Groups":
        return cls(lists.flatten(), lists.value_lengths().to_numpy().astype(np.int64))

    def values(self, field: str) -> np.ndarray:
        return self.members.field(field).to_numpy(zero_copy_only=False)

    def plausible_pairs(
        self, set_sizes: np.ndarray, bitmaps: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all pairs within each group that have different labels and pass the size and bitmap filters."""
        positions = np.arange(len(self.members))
        pair_counts = np.repeat(np.cumsum(self.sizes), self.sizes) - positions - 1
        left = np.repeat(positions, pair_counts)
        right = (
            left
            + 1
            + np.arange(len(left))
            - np.repeat(np.cumsum(pair_counts) - pair_counts, pair_counts)
        )
        max_distances = (
            (set_sizes[left] + set_sizes[right]) * (100 - percent) // (100 + percent)
        )
        labels = self.values("label")
        is_candidate = (labels[left] != labels[right]) & (
            np.abs(set_sizes[left] - set_sizes[right]) <= max_distances
        )
        left = left[is_candidate]
        right = right[is_candidate]
        within_distance = (
            _compute_hamming_distances(bitmaps, left, right)
            <= max_distances[is_candidate]
        )
        return left[within_distance], right[within_distance]


def _iter_candidate_pairs(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[tuple[Groups, np.ndarray, np.ndarray]]:
    """Yield groups of sketches with their candidate pairs in both directions."""
    for batch in batches:
        for chunk in slice_by_size(
            Groups.of(batch["members"]).sizes ** 2 // 2 + 1, PAIRS_PER_BATCH
        ):
            groups = Groups.of(batch["members"][chunk])
            left, right = groups.plausible_pairs(
                groups.values("n_shingles"), groups.values("bitmap"), percent
            )
            yield groups, np.append(left, right), np.append(right, left)


def first_partners(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each member's candidate match with the lowest `rank`. Unmatched `crowded` members get a null `partner`."""
    for groups, left, right in _iter_candidate_pairs(batches, percent):
        ids = groups.values("set_id")
        rank_order = np.argsort(groups.values("rank")[right])
        matched_idx, first_idx = np.unique(left[rank_order], return_index=True)
        partner_ids = np.ma.masked_all(len(ids), np.int64)
        partner_ids[matched_idx] = ids[right[rank_order[first_idx]]]
        output_mask = ~partner_ids.mask | groups.values("crowded")
        yield pa.record_batch(
            {"set_id": ids[output_mask], "partner": pa.array(partner_ids[output_mask])}
        )


def suspect_groups(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each group to the sorted ids of the members that appear in one of its candidate pairs."""
    for groups, left, _ in _iter_candidate_pairs(batches, percent):
        candidate_idx = np.unique(left)
        ids = groups.values("set_id")[candidate_idx]
        offsets = np.unique(
            np.searchsorted(candidate_idx, np.append(0, np.cumsum(groups.sizes)))
        )
        ids_by_group = [np.sort(ids[start:stop]) for start, stop in pairwise(offsets)]
        yield pa.record_batch({"set_ids": pa.array(ids_by_group, pa.list_(pa.int64()))})


def _find_root(parents: dict[int, int], label: int) -> int:
    while label in parents:
        parents[label] = parents.get(parents[label], parents[label])
        label = parents[label]
    return label


def _iter_spanning_edges(
    groups: Groups, shingle_words: int, percent: int
) -> Iterator[dict[str, int]]:
    shingle_sets = build_shingle_sets(groups.members.field("text"), shingle_words)
    set_sizes = np.fromiter(map(len, shingle_sets), np.int64)
    bitmaps = np.fromiter(map(_build_bitmap, shingle_sets), object)
    labels = groups.values("label").tolist()
    parents: dict[int, int] = {}
    for left, right in zip(*groups.plausible_pairs(set_sizes, bitmaps, percent)):
        min_root, max_root = sorted(
            (_find_root(parents, labels[left]), _find_root(parents, labels[right]))
        )
        if min_root != max_root:
            overlap = len(
                np.intersect1d(
                    shingle_sets[left], shingle_sets[right], assume_unique=True
                )
            )
            if 100 * overlap >= percent * (
                set_sizes[left] + set_sizes[right] - overlap
            ):
                parents[max_root] = min_root
                yield {"a": min_root, "b": max_root}


def confirmed_links(
    shingle_words: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity and yield spanning edges `a < b` that connect matching labels."""
    for batch in filter(len, batches):
        groups = Groups.of(batch["members"])
        text_bytes = np.add.reduceat(
            byte_lengths(groups.members.field("text")),
            np.cumsum(groups.sizes) - groups.sizes,
        )
        for chunk in slice_by_size(text_bytes + 2 * groups.sizes**2, SLICE_BYTES):
            edges = _iter_spanning_edges(
                Groups.of(batch["members"][chunk]), shingle_words, percent
            )
            yield pa.RecordBatch.from_pylist(list(edges), _EDGE_ARROW_SCHEMA)


def contracted_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges and link each label directly to the minimum of its connected component."""
    parents: dict[int, int] = {}
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(
                (_find_root(parents, a), _find_root(parents, b))
            )
            if min_root != max_root:
                parents[max_root] = min_root
    yield pa.record_batch(
        [[_find_root(parents, label) for label in parents], list(parents)],
        _EDGE_ARROW_SCHEMA,
    )
