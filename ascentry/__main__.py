"""Command-line entry point. Also serves as the application file for spark-submit."""

from ascentry.cli import main

if __name__ == "__main__":
    main()
