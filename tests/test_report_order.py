"""Reports come in reading order, with subtotals, from a small hand-made warehouse."""

from roadmart.plans import reports


def test_age_report_counts_and_order(spark):
    tables = {
        "dim_date": spark.createDataFrame([(1, 2024), (2, 2023)], "date_id long, year int"),
        "dim_person": spark.createDataFrame([(1, "0_to_16", "Driver"), (2, "75_or_older", "Driver"), (3, "75_or_older", "Pedestrian")],
                                            "person_id long, age_group string, road_user string"),
        # One death of another year and one without a person key stay out.
        "fact_person_fatality": spark.createDataFrame(
            [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 1, 1), (3, 2, 1), (None, 1, 1)], "person_id long, date_id long, fatality_count int"),
    }
    got = [tuple(r) for r in reports.report_age_user(tables).collect()]
    assert [r[2] for r in got] == [3, 3, 2, 1, 1, 1, 1]
    assert set(got) == {("All Age Groups", "Driver", 3), ("75_or_older", "All Road Users", 3), ("75_or_older", "Driver", 2),
                        ("0_to_16", "Driver", 1), ("0_to_16", "All Road Users", 1), ("75_or_older", "Pedestrian", 1),
                        ("All Age Groups", "Pedestrian", 1)} and len(got) == 7
