from logloom.cli import main

main()
