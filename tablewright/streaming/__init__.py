"""Streaming jobs that update their output incrementally as files arrive.

Each run processes the files added since the previous run and then stops. Checkpoints and state are stored in the output
folder, so a run with the same folder resumes where the last one stopped. Late data is never dropped.
"""
