"""A transport that answers from recorded responses instead of the network (made up for
the tests): bodies live in a JSON file named by the RECORDED_API_FILE variable, and a file
beside it lists the requests."""

import json
import os


def recorded_transport(endpoint, params):
    with open(os.environ["RECORDED_API_FILE"], encoding="utf-8") as fh:
        recorded = json.load(fh)
    with open(os.environ["RECORDED_API_FILE"] + ".calls", "a", encoding="utf-8") as fh:
        fh.write(f"{params['time']}|{params['for']}\n")
    key = f"{params['time']}|{params['for']}"
    if key not in recorded:
        return 204, "[]"
    return 200, recorded[key]
