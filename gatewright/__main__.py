"""Run a job: ``python -m gatewright``, or pass this file to ``spark-submit``."""

from gatewright.cli import main

if __name__ == "__main__":
    main()
