"""Streaming jobs: rules applied to rows as they arrive, with checkpointed restarts."""
