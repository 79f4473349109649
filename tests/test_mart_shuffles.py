"""Check how many rows a mart export shuffles, using synthetic orders."""

from ordersieve.jobs.mart import export_mart, read_mart
from ordersieve.operators import dedup
from tests.support import at, make_order, orders, collect_sorted_rows


def test_export_deduplicates_only_repeated_keys_in_one_pass(
    spark, tmp_path, monkeypatch
):
    dedup_row_counts = []
    original_keep_last = dedup.keep_last

    def spy(df, *args, **kwargs):
        dedup_row_counts.append(df.count())
        return original_keep_last(df, *args, **kwargs)

    monkeypatch.setattr(dedup, "keep_last", spy)
    addresses = [(None, None), (1, "Eastwick"), (2, "Westwick")]
    rows = [
        make_order(
            order_id=f"{n:03}",
            order_date=f"2026-01-0{n % 3 + 1}",
            city=addresses[n % 3][1],
        )
        | {"sales": "1", "arrived_at": at(10)}
        for n in range(300)
    ]
    resent_rows = [row | {"sales": "2", "arrived_at": at(20)} for row in rows[:5]]
    export_mart(orders(spark, *rows, *resent_rows), str(tmp_path))
    mart_df = read_mart(spark, str(tmp_path))
    assert collect_sorted_rows(
        mart_df, "order_id", "sales", "address_version", "city"
    ) == [(f"{n:03}", 2.0 if n < 5 else 1.0, *addresses[n % 3]) for n in range(300)]
    assert len(dedup_row_counts) == 1 and 10 <= dedup_row_counts[0] < 40
