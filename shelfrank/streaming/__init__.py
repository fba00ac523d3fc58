"""Structured Streaming jobs that update tables incrementally as feed files arrive.

None of them sets a watermark: late events must be counted however late they are, and a single device clock running
weeks ahead would advance the watermark past all other events. Checkpoints and state live in the job's output
directory, so a job restarted with the same directory resumes without losing or double-counting rows.
"""
