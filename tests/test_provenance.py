from almoner.plans import provenance
from almoner.schemas import PROFILE_FIELDS
from tests import page_model
from tests.odd_tables import page
from tests.support import PAGE_URL, assert_rows, read_table, write_table


def reference_provenance(data_dir):
    profiles = page_model.valid_profiles(data_dir)
    compat_by_seq = {
        row["seq"]: row for row in page_model.parsed_captures(data_dir, compat=True)
    }
    for row in read_table(data_dir, "charities"):
        pages = profiles.get(row["ein"], [])
        for field in PROFILE_FIELDS if row["ein"] is not None else ():
            is_compat_field = field not in ("name", "review", "nonprofit_status")
            candidates_by_origin = {
                "current": pages[-1:],
                "outdated": pages,
                "quirk": [
                    compat_by_seq[capture["seq"]]
                    for capture in pages
                    if is_compat_field
                ],
            }
            matches = [
                (origin, capture["seq"])
                for origin, candidates in candidates_by_origin.items()
                for capture in reversed(candidates)
                if capture[field] == row[field]
            ]
            fallback = "missing" if row[field] is None else "unexplained"
            origin, seq = (
                matches[0] if matches else (fallback if pages else "no_page", None)
            )
            yield {"ein": row["ein"], "field": field, "origin": origin, "seq": seq}


def test_provenance_matches_reference_implementation(spark, data_dir):
    provenance_df = provenance.trace_field_provenance(spark, data_dir)
    assert provenance_df.columns == ["ein", "field", "origin", "seq"]
    assert_rows(provenance_df, reference_provenance(data_dir))


def test_classifies_each_rating_origin(spark, tmp_path):
    ratings = {"1": 80.5, "2": 70.5, "3": 70.0, "4": None, "5": 12.0, "6": 80.5}
    profiles = [{"ein": ein, "rating": rating} for ein, rating in ratings.items()]
    captures = [
        {
            "seq": 10 * int(ein) + n,
            "url": PAGE_URL + ein,
            "status": 200,
            "html": page(score=score),
        }
        for ein in "12345"
        for n, score in enumerate([70.5, 70.5, 80.5])
    ]
    write_table(tmp_path, "charities", profiles)
    write_table(tmp_path, "page_captures", captures + captures)

    provenance_df = provenance.trace_field_provenance(spark, str(tmp_path)).filter(
        "field = 'rating'"
    )
    assert sorted(provenance_df.drop("field").collect()) == [
        ("1", "current", 12),
        ("2", "outdated", 21),
        ("3", "quirk", 31),
        ("4", "missing", None),
        ("5", "unexplained", None),
        ("6", "no_page", None),
    ]
