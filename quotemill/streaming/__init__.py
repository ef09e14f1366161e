"""Structured Streaming jobs.

Every ``start_*`` function takes its inputs and a job ``folder``, which holds the checkpoint and its outputs.
Restarting with the same folder resumes from the checkpoint; a new folder replays the input. ``every`` sets a trigger
interval (such as ``"10 seconds"``) and runs the job until stopped. Without it, the job exits once it has caught up.
"""
