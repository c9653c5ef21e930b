from fieldgrade.cli import main

main()
