from pricegrove.cli import main

main()
