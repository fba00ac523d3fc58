import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from shelfrank.errors import SettingError
from shelfrank.llm.components import reduce_to_star_edges, find_component_roots
from shelfrank.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text", [text or "" for text in EDGE_CASE_TEXTS], ids=range(len(EDGE_CASE_TEXTS))
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_simhash(text)


def test_shingle_hash_matches_spark_xxhash64(spark):
    assert (
        fingerprint("Café  AU lait".encode())
        == spark.range(1).select(xxhash64(lit("café au lait"))).first()[0]
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 5])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = set(map(signed, fingerprints))
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        distance,
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_rejects_hamming_distance_above_limit(spark):
    with pytest.raises(SettingError):
        find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 7)


def test_connected_components_of_long_paths_and_large_stars(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1100), 100)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((n, n + 1) for n in range(-60, 60)),
        (700, 700),
    ]
    edges += [(9999, leaf) for leaf in range(2000, 2300)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {node: root for node, root in expected.items() if node != root}
    assert (
        dict(
            find_component_roots(
                spark.createDataFrame(edges, "node bigint, other bigint")
            ).collect()
        )
        == expected
    )
    assert dict(reduce_to_star_edges(np.array(edges).T).T.tolist()) == expected


def test_groups_near_duplicates_and_keeps_lowest_doc_id(spark):
    base_words = generate_text("base", 300).split()
    rows = [
        (n, " ".join([*base_words[:n], "edit", *base_words[n + 1 :]]))
        for n in range(40)
    ]
    rows += [(n, generate_text("copied")) for n in (*range(100, 160), None)] + [
        row[:2] for row in make_edge_case_rows()
    ]
    fingerprints = [fingerprint((text or "").encode()) for _, text in rows]
    roots = reference_connected_components(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints), 4)
    )
    min_id_by_root = dict.fromkeys(roots.values())
    for (doc_id, _), value in sorted(
        zip(rows, fingerprints, strict=True), key=lambda pair: -(pair[0][0] or 0)
    ):
        min_id_by_root[roots[value]] = (
            min_id_by_root[roots[value]] if doc_id is None else doc_id
        )

    documents_df = make_corpus_df(spark, rows)
    expected = [
        (doc_id, value, min_id_by_root[roots[value]])
        for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]
    assert sort_rows(near_duplicate_groups(documents_df).collect()) == sort_rows(
        expected
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert (
        len(
            re.findall(
                r"Input.* text#.*\nArguments: hashpartitioning",
                get_physical_plan(deduplicated_df),
            )
        )
        == 1
    )
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(min_id_by_root.values())
    )
