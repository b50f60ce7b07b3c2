"""Entry point for `python -m pageloom`."""

from pageloom.cli import main

if __name__ == "__main__":
    main()
