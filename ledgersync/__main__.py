from ledgersync.cli import main

main()
