from airwarden.cli import main

main()
