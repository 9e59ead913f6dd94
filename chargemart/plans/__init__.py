"""Multi-step jobs. Each step overwrites its own output, so an interrupted job can safely be rerun."""
