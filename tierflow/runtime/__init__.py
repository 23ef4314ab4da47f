"""Runtime utilities shared by all jobs: session settings, scratch space and small-file I/O."""
