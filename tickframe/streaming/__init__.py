"""Structured Streaming versions of the loads: restartable, ending where the batch jobs end."""
