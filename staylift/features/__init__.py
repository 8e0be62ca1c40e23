"""Build one feature row per member from member records and event logs.

Each `with_*` function adds columns to a DataFrame that has `member_id`. Logs are aggregated before
joining, always with map-side partial aggregation, so a hot key (even one with a third of a log's
rows) adds no skew overhead. The join drops events with a null or unmatched `member_id`.
"""
