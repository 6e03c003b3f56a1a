"""Test fuzzy name matching against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations, groupby
from random import Random

from cartonledger.audits.roster import find_similar_names
from cartonledger.plans.audits.queries import salesperson_name_clusters
from tests.support.awkward import SALESPEOPLE
from tests.support.tables import (
    make_dataframe,
    order,
    roster,
    collect_sorted,
    write_tables,
)


def distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def random_texts(seed, alphabet, count, max_length):
    rng = Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def name_key(text):
    return " ".join(
        sorted(
            "".join(chars)
            for is_word, chars in groupby(text.lower(), str.isalpha)
            if is_word
        )
    )


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    words = longer.split()
    if len(words) > 2 and tuple(shorter.split()) in combinations(words, len(words) - 1):
        return True
    return len(longer) - len(shorter) <= 1 and distance(left, right) == 1


def test_substring_blocking_finds_all_names_within_edit_distance(spark):
    names = set(random_texts(1, "abA😀 ", 60, 9))
    people = set(random_texts(2, "abA😀 ", 250, 11))
    matches_df = find_similar_names(
        spark.createDataFrame([(person,) for person in people], "sales_person STRING"),
        make_dataframe(spark, "roster", roster(*((name, None) for name in names))),
        max_distance=2,
    )
    pairs = (
        (p, name, distance(p.lower().strip(" "), name.lower().strip(" ")))
        for p in people
        for name in names
    )
    assert set(collect_sorted(matches_df, "sales_person", "sales", "distance")) == {
        pair for pair in pairs if pair[2] <= 2
    }


def test_name_clusters_match_connected_components(spark, tmp_path):
    people = [
        *SALESPEOPLE,
        *random_texts(3, "abcdÉ𐐀 #", 250, 9),
        "Zoe\N{COMBINING DIAERESIS}lle Ray",
        "Ray lle zoe",
    ]
    people += [
        "Fay Hill senior",
        "senior Hill",
        "Fay Hill Hill Hill",
        "junior junior Hill",
        "junior Hill",
    ]
    for letter, edit_pos, suffix in zip(
        "fghijk", (0, 127, 128, 128, 255, 256), ("yz", "yz", "yz", "", "", "")
    ):
        long_name = (letter + "lm") * 100
        people += [long_name[:edit_pos] + infix + suffix for infix in ("x", "")]
        people += [long_name[1 : edit_pos + 1] + infix + suffix for infix in ("v", "w")]
    person_counts = Counter(person for person in people if person and name_key(person))
    key_counts = Counter(map(name_key, person_counts.elements()))

    clusters = {key: {key} for key in key_counts}
    for left, right in combinations(key_counts, 2):
        if is_one_edit_apart(left, right):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    canonical_keys = {
        key: min(cluster, key=lambda k: (-key_counts[k], k))
        for key, cluster in clusters.items()
    }
    spelling_counts = Counter(
        canonical_keys[name_key(person)] for person in person_counts
    )

    data_dir = write_tables(
        tmp_path, sales_orders=[order(sales_person=person) for person in people]
    )
    assert collect_sorted(salesperson_name_clusters(spark, data_dir)) == sorted(
        (
            person,
            name_key(person),
            count,
            canonical_keys[name_key(person)],
            spelling_counts[canonical_keys[name_key(person)]],
        )
        for person, count in person_counts.items()
    )
