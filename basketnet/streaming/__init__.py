"""Structured Streaming jobs that keep counts, rules and evidence current as data lands.

Each job reads a landing folder with the file source (files are taken in
arrival order), checkpoints its progress under the session's checkpoint
folder, and writes results idempotently per micro-batch, so a restart from the
checkpoint neither loses nor double-counts rows.  With ``availableNow`` the
query processes everything that has landed and stops; its final result equals
the batch answer over the same rows.
"""
