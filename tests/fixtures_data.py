"""Small made-up readings rows for layout tests."""

import datetime as dt

READINGS_DDL = ("seq long, key string, text string, value int, event_ms long, arrival_ts timestamp, "
                "marker_ms long, gateway string")


def reading_rows(items):
    """(seq, key, event_ms) triples as full readings rows."""
    return [(s, k, "t", 1, e, dt.datetime.fromtimestamp(e / 1000, dt.timezone.utc), None, "gw-01")
            for s, k, e in items]
