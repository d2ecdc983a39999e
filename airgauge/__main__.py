"""CLI entry point for ``python -m airgauge`` and ``spark-submit``."""

from airgauge.cli import main

if __name__ == "__main__":
    main()
