from tallyloom import catalog, cli

if __name__ == "__main__":
    cli.main(jobs=catalog.get_package_jobs("tallyloom.llm"))
