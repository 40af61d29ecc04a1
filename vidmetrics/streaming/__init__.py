"""Structured Streaming jobs that keep tables current as files land.

Pages and log rows can land days late or twice, so by default no job has a watermark. A micro-batch may be
replayed after a stop, so every job's update is idempotent. Hence the resulting tables do not depend on
arrival order, batch boundaries or restarts.

All jobs take the same arguments: the session, the landing folder, the location of their table, the folder
for their saved progress, and a `Pace`.
"""
