from yardbook.cli import main

main()
