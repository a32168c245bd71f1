"""Structured Streaming jobs: stateless file-sink streams, and micro-batch jobs
whose outputs and state are written per ``batch_id`` so a retried or resumed
batch replaces exactly what it wrote before."""
