from gablemark.cli import main

main()
