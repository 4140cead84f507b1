"""CLI entry point for ``spark-submit run_job.py JOB DATA_DIR [options]``."""

from tillmark.cli import main

if __name__ == "__main__":
    main()
