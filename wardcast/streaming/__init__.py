"""Structured Streaming jobs for admissions data.

Each call processes the data that has arrived since the last call with the same ``output_dir`` and returns
the job's output table. Given a trigger ``interval``, such as "5 minutes", it keeps running instead. Results
are independent of arrival order, micro-batch boundaries and restarts.
"""

from wardcast.streaming.cases import stream_open_cases, stream_patient_profile
from wardcast.streaming.ingest import stream_clean_admissions, stream_csv_ingest
from wardcast.streaming.monitoring import (
    stream_daily_stay_mix,
    stream_live_confusion,
    stream_weekly_accuracy,
)

__all__ = [
    "stream_clean_admissions",
    "stream_csv_ingest",
    "stream_daily_stay_mix",
    "stream_live_confusion",
    "stream_open_cases",
    "stream_patient_profile",
    "stream_weekly_accuracy",
]
