"""Run a corpus job from the command line: ``python -m gatewright.llm --help``."""

from gatewright.cli import main
from gatewright.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
