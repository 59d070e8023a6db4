"""Column functions: exact amounts, hex identifiers, fingerprints, topic hashes."""

import hashlib
import json
import random

from pyspark.sql import functions as F

from auctionlake.functions import abi as A
from auctionlake.functions import amounts
from auctionlake.functions.fingerprint import canonical_json, scoped_key_id
from auctionlake.functions.once import computed_once
from auctionlake.operators.bundles import import_orders
from auctionlake.operators.orders import immutable_hash, normalize_orders
from auctionlake.operators.trades import normalize_api_trades
from auctionlake.sources.rpc import land_rpc_logs

UINT256_MAX = 2**256 - 1


def test_hex_words_convert_exactly(spark):
    rng = random.Random(7)
    values = [0, 1, 2**64, 2**64 - 1, 10**38, 10**38 - 1, 2**120 - 1, 2**120, UINT256_MAX]
    values += [rng.getrandbits(rng.choice([8, 60, 64, 100, 128, 200, 256])) for _ in range(200)]
    df = spark.createDataFrame([(f"{v:064x}", str(v)) for v in values], "w string, expected string")
    got = df.select(amounts.hex_word_to_decimal(F.col("w")).alias("got"), "expected").collect()
    assert all(r["got"] == r["expected"] for r in got)


def test_amount_validation_and_sum(spark):
    df = spark.createDataFrame(
        [("0",), ("007",), (str(UINT256_MAX),), (str(UINT256_MAX + 1),), ("1.5",), ("-1",), ("",), (None,)], "a string"
    )
    got = [r[0] for r in df.select(amounts.canonical_amount("a")).collect()]
    assert got == ["0", "7", str(UINT256_MAX), None, None, None, None, None]
    parts = [str(2**200), str(2**255), "0", None, "999999999999999999999999999"]
    arr = spark.createDataFrame([(parts,)], "a array<string>")
    total = arr.select(amounts.sum_amounts(F.col("a"))).first()[0]
    assert total == str(2**200 + 2**255 + 999999999999999999999999999)


def test_signed_words(spark):
    values = [0, 1, -1, -(2**255), 2**255 - 1, -123456789]
    df = spark.createDataFrame([(f"{v % 2**256:064x}", str(v)) for v in values], "w string, e string")
    got = df.select(amounts.signed_word_to_decimal(F.col("w")).alias("g"), "e").collect()
    assert all(r["g"] == r["e"] for r in got)


def test_topic_hashes_of_shipped_events():
    # Keccak-256 of canonical event signatures, as published for these contracts.
    expected = {
        "Trade(address,address,address,uint256,uint256,uint256,bytes)":
            "0xa07a543ab8a018198e99ca0184c93fe9050a79400a0a723441f84de1d972cc17",
        "Settlement(address)": "0x40338ce1a7c49204f0099533b1e9a7ee0a3d261f84974ab7af36105b8c4e9db4",
        "Interaction(address,uint256,bytes4)": "0xed99827efb37016f2275f98c4bcf71c7551c75d59e9b450f79fa32e60be672c2",
        "SwapGuardSet(address,address)": "0x41f583e2d25b3921afe66987b63b0b5e4cf2acbbbed4a477fd19a22180f3f859",
    }
    for sig, topic in expected.items():
        assert "0x" + A.keccak256(sig.encode()).hex() == topic
    spec = A.parse_signature(
        "OrderPlacement(address indexed sender,(address,address,address,uint256,uint256,uint32,bytes32,uint256,"
        "bytes32,bool,bytes32,bytes32) order,(uint8,bytes) signature,bytes data)"
    )
    assert spec.topic == "0xcf5f9de2984132265203b5c335b25727702ca77262ff622e136baa7362bf1da9"
    # ERC-20 selectors are the first four bytes of the same hash.
    assert A.keccak256(b"decimals()")[:4].hex() == "313ce567"


def test_work_id_and_immutable_hash_golden(spark):
    owner = "0x" + "11" * 20
    row = spark.createDataFrame([("testnet", 11155111, "owner", owner.upper().replace("0X", "0x"))],
                                "e string, c bigint, k string, key string")
    got = row.select(scoped_key_id("e", "c", "k", "key")).first()[0]
    assert got == "cdfe03807c0e6c1522211742412d98f29d71154439cfc04f159bf2591fdde30b"
    uid = "0x" + "11" * 32 + "10" * 20 + "713fb300"
    order = spark.createDataFrame(
        [(uid, "0x" + "10" * 20, "0x" + "20" * 20, "0x" + "30" * 20, "100", "90", 1900000000, "0x" + "40" * 32)],
        "uid string, owner string, sell string, buy string, sa string, ba string, vt bigint, app string",
    )
    h = order.select(
        immutable_hash(F.col("uid"), F.col("owner"), F.col("sell"), F.col("buy"), F.lit(None).cast("string"),
                       F.col("sa"), F.col("ba"), F.col("vt"), F.col("app"), F.lit("sell"), F.lit(False))
    ).first()[0]
    assert h == "848c5db74201bc6a74e304444bf2b138682c5c2156aca00f330bd1959eb81ed3"
    python_side = {
        "appDataHash": "0x" + "40" * 32, "buyAmount": "90", "buyToken": "0x" + "30" * 20, "kind": "sell",
        "owner": "0x" + "10" * 20, "partiallyFillable": False, "receiver": None, "sellAmount": "100",
        "sellToken": "0x" + "20" * 20, "uid": uid, "validTo": 1900000000,
    }
    assert h == hashlib.sha256(json.dumps(python_side, sort_keys=True, separators=(",", ":")).encode()).hexdigest()


def test_canonical_json_matches_python(spark):
    # Invented documents with nesting, non-ASCII text and floats.
    docs = ['{"b":1,"a":{"z":[1,2,{"y":"é"}],"x":null}}', '{"v":1.0e-05,"w":"line\\nbreak"}', "not json", None]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in docs], "d string").select(canonical_json("d")).collect()]
    exp = [json.dumps(json.loads(d), sort_keys=True, separators=(",", ":")) if d and d[0] == "{" else None for d in docs]
    assert got == exp


def test_sums_of_one_amount_or_none(spark):
    rows = [(["0042"],), ([None],), ([],), (None,), ([str(UINT256_MAX)],), (["1", "2"],)]
    got = [r[0] for r in spark.createDataFrame(rows, "a array<string>").select(amounts.sum_amounts(F.col("a"))).collect()]
    assert got == ["42", "0", "0", "0", str(UINT256_MAX), "3"]


def test_costly_values_are_compiled_and_computed_once(spark):
    docs = spark.createDataFrame([], "environment string, chain_id bigint, observed_at timestamp, endpoint string, source_key string, payload string")
    logs = spark.createDataFrame(
        [], "environment string, chain_id bigint, observed_at timestamp, address string, topics array<string>, data string, "
        "blockNumber string, blockHash string, transactionHash string, transactionIndex string, logIndex string, removed boolean"
    )
    for rows in (normalize_orders(docs), normalize_api_trades(docs), land_rpc_logs(logs)):
        plan = rows.accepted._jdf.queryExecution().analyzed().toString()
        generators = [line for line in plan.splitlines() if "Generate inline" in line]
        # A generator interprets what it is given, so it gets finished values.
        assert generators and not any("lower(" in line for line in generators)
    plan = computed_once(spark.range(5), ["id"], F.sha2(F.col("id").cast("string"), 256).alias("h")).where("h > 'a'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2(") == 1


def test_bundle_rows_are_read_once(spark):
    manifests = spark.createDataFrame([], "bundle_id string, environment string, chain_id bigint, snapshot_at timestamp")
    rows = spark.createDataFrame([], "bundle_id string, dataset string, path string, row_index bigint, payload string")
    plan = import_orders(manifests, rows, None).accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
