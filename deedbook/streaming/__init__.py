"""Structured Streaming jobs for the monthly updates.

Each job processes all available data and then returns, so it can be scheduled like a batch job;
the next run resumes from its checkpoint. Sales are registered months or years late and
must never be dropped, so no job sets a watermark.
"""
