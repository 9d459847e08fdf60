from freightmart.cli import main

main()
