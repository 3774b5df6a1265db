"""Check top-k recommendations from ranked candidate lists against a brute-force reference."""

import random

from hiremarts.models import suggestions
from hiremarts.session import create_small_dataframe
from tests.compare import collect_sorted_rows, count_shuffled_rows

LATEST_VISIT_SCHEMA = "applicant_id long, hidden_id long, visits long, from_id long, tenant string, family string, month_no int"


def test_recommends_top_unseen_openings_without_shuffling_all_candidates(
    unfriendly_session,
):
    spark = unfriendly_session
    rng = random.Random(0)
    num_openings = 1300
    list_names = [
        "neighbours/1",
        "month/acme/data/5",
        "month/acme/data/6",
        "family/acme/data",
        "tenant/acme",
        "all",
    ]
    candidates = [
        (list_name, rank, opening, 1 / (rank + list_index % 3))
        for list_index, list_name in enumerate(list_names)
        for rank, opening in enumerate(rng.sample(range(num_openings), num_openings), 1)
    ]
    scores = {
        opening: score
        for *_, opening, score in sorted(
            candidates, key=lambda candidate: candidate[-1]
        )
    }
    ranked = sorted(scores, key=lambda opening: (-scores[opening], opening))
    # Two applicants have already visited nearly all openings, including top-ranked ones.
    visited = {key: rng.sample(ranked[:12], 1 + key % 3) for key in range(500)} | {
        500: ranked[:1100],
        501: ranked[4:],
    }

    latest_visits_df = create_small_dataframe(
        spark,
        [(key, 0, len(seen), 1, "acme", "data", 5) for key, seen in visited.items()],
        LATEST_VISIT_SCHEMA,
    )
    visited_pairs = [
        (key, opening) for key, seen in visited.items() for opening in seen
    ]
    visited_df = create_small_dataframe(
        spark, visited_pairs, "applicant_id long, opening_id long"
    )
    candidates_df = create_small_dataframe(
        spark, candidates, "list string, place long, opening_id long, score double"
    )
    recommendations_df = suggestions._recommend_unseen_openings(
        latest_visits_df, visited_df, candidates_df, 10
    )

    expected = [
        (key, rank, opening)
        for key, seen in visited.items()
        for rank, opening in enumerate(
            [opening for opening in ranked if opening not in seen][:10], 1
        )
    ]
    assert (
        collect_sorted_rows(
            recommendations_df.select("applicant_id", "suggestion_rank", "opening_id")
        )
        == expected
    )
    assert count_shuffled_rows(recommendations_df) < len(list_names) * (
        len(visited_pairs) + 10 * len(visited)
    )
