"""Small hand-built incident rows with known answers.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from incidentlens.schema import INCIDENT_ROWS_SCHEMA

HEADER = ["Country", "Year", "Attack Type", "Industry", "Loss", "Users", "Source", "Vulnerability", "Defense", "Hours"]

CLEAN = [
    ["Brazil", "2015", "DDoS", "Banking", "10.00", "100", "Insider", "Zero-day", "Firewall", "10"],
    ["Brazil", "2015", "DDoS", "IT", "20.00", "300", "Insider", "Zero-day", "Firewall", "20"],
    ["Brazil", "2017", "DDoS", "Banking", "30.00", "200", "Unknown", "Weak Passwords", "Antivirus", "15"],
    ["Brazil", "2015", "Malware", "IT", "5.50", "50", "Insider", "Zero-day", "Encryption", "40"],
    ["UK", "2015", "DDoS", "Banking", "20.00", "400", "Unknown", "Weak Passwords", "Firewall", "30"],
    ["UK", "2016", "DDoS", "IT", "25.00", "500", "Hacker Group", "Zero-day", "Antivirus", "12"],
    ["UK", "2016", "DDoS", "IT", "15.00", "150", "Hacker Group", "Zero-day", "Antivirus", "13"],
    ["New Zealand", "2015", "Malware", "Banking", "8.25", "700", "Insider", "Weak Passwords", "Firewall", "5"],
    ["New Zealand", "2016", "Malware", "Banking", "1.75", "600", "Insider", "Weak Passwords", "Firewall", "6"],
    ["UK", "2015", "Phishing", "IT", "0.00", "0", "Unknown", "Zero-day", "Encryption", "50"],
]


def feed_rows(spark, records, extra=None):
    """A feed DataFrame from lists of ten fields (shorter lists are short rows)."""
    base = dt.datetime(2020, 1, 1)
    data = []
    for i, rec in enumerate(records, start=1):
        fields = list(rec) + [None] * (10 - len(rec))
        data.append((i, 1, i, *fields, (extra or {}).get(i), base + dt.timedelta(minutes=i)))
    return spark.createDataFrame(data, INCIDENT_ROWS_SCHEMA)
