import os
import sys
from pathlib import Path

ROOT = str(Path(__file__).resolve().parents[2])
# Python workers import the operators as well.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
