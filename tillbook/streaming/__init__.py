"""Structured Streaming jobs that incrementally update tables and KPIs as files arrive.

Late records are never dropped, so there are no watermarks, and results do not depend on arrival order or
micro-batch boundaries. A job restarted with the same output resumes from its checkpoint.
"""
