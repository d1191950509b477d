"""Structured Streaming jobs that incrementally update tables as files land.

Each job processes the available files in micro-batches and then stops. Rerunning it with the same `output_dir`
resumes from its checkpoint. With a trigger interval such as `every="1 minute"`, it keeps running instead.

The jobs also consume the changes that syncs make to their input tables, so their counts match the synced tables.

None of them uses a watermark. A watermark is global across stations, so it would drop rows from a station that uploads
days later than the others. `progress` tracks event time per station instead.
"""
