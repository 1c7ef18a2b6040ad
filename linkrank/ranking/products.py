"""Build the two sparse matrices used to propagate a block's ranks. See ``linkrank.ranking.blocks``.

The sending matrix maps the block's page outflows to message slots, and the receiving matrix maps incoming slots to page
inflows. Both use CSR format: row ``r`` has the entries of ``col`` and ``weight`` in ``start[r]:start[r + 1]``.
"""

import numpy as np
import pyarrow as pa

MATRIX_SCHEMA = "start array<int>, col array<int>, weight array<double>"
_ADDRESS_SCHEMA = """block int, size int, dst array<bigint>, slot array<int>, weight array<double>,
              hub array<bigint>, hub_slot array<int>"""

ROUTES_SCHEMA = f"""sending struct<{MATRIX_SCHEMA}, parcels array<struct<block int, first int, last int>>>,
             addresses array<struct<{_ADDRESS_SCHEMA}>>"""


def route(pages: pa.ListScalar) -> dict:
    """Assign a slot to each value that a block sends, and build a routing table for each destination block.

    Multiple links to the same target share one slot holding their sum. A page's remaining links into the same block
    share one slot holding its outflow, as do all of a hub's links into that block.
    """
    ids, dst, weight, dst_block, hub_block = _flatten_fields(
        pages, "id", "dst", "weight", "dst_block", "hub_block"
    )
    src = _parent_indices(pages, "dst")
    hub = _parent_indices(pages, "hub_block")
    _, first_link, target, n_links = np.unique(
        dst, return_index=True, return_inverse=True, return_counts=True
    )
    is_summed = n_links[target] > 1
    keys = (
        np.r_[dst_block, hub_block].astype(np.int64) << 32
        | np.r_[np.where(is_summed, len(ids) + target, src), hub]
    )
    keys, slot = np.unique(keys, return_inverse=True)
    slot, hub_slot = np.split(slot, [len(dst)])
    blocks, offsets, sizes = np.unique(
        keys >> 32, return_index=True, return_counts=True
    )

    local_index = keys & 0xFFFFFFFF
    outflow_slots = np.flatnonzero(local_index < len(ids))
    sending_matrix = _build_csr_matrix(
        len(keys),
        np.r_[outflow_slots, slot[is_summed]],
        np.r_[local_index[outflow_slots], src[is_summed]],
        np.r_[np.ones(len(outflow_slots)), weight[is_summed]],
    )
    slot_ranges = list(zip(blocks, offsets, offsets + sizes - 1))

    sorted_links = first_link[np.argsort(slot[first_link], kind="stable")]
    sorted_hubs = np.argsort(hub_slot)
    links_by_block = np.split(
        sorted_links, np.searchsorted(slot[sorted_links], offsets[1:])
    )
    hubs_by_block = np.split(
        sorted_hubs, np.searchsorted(hub_slot[sorted_hubs], offsets[1:])
    )
    addresses = [
        {
            "block": block,
            "size": size,
            "dst": dst[links],
            "slot": (slot[links] - offset).astype(np.int32),
            "weight": np.where(is_summed[links], 1.0, weight[links]),
            "hub": ids[hub[hubs]],
            "hub_slot": (hub_slot[hubs] - offset).astype(np.int32),
        }
        for block, offset, size, links, hubs in zip(
            blocks, offsets, sizes, links_by_block, hubs_by_block
        )
    ]
    return {
        "sending": sending_matrix | {"parcels": slot_ranges},
        "addresses": addresses,
    }


def receiving_matrix(
    ids: pa.ListScalar, addresses: pa.ListScalar, hub_links: pa.ListScalar
) -> dict:
    """Build the CSR matrix that maps the slots in ``addresses``, concatenated in sender order, to the page ``ids``."""
    size, dst, slot, weight, hub, hub_slot = _flatten_fields(
        addresses, "size", "dst", "slot", "weight", "hub", "hub_slot"
    )
    hub_src, hub_dst, hub_weight = _flatten_fields(hub_links, "id", "dst", "weight")
    offsets = np.cumsum(size) - size
    slot = slot + offsets[_parent_indices(addresses, "slot")]
    hub_slot = hub_slot + offsets[_parent_indices(addresses, "hub_slot")]
    targets = _find_indices(np.r_[dst, hub_dst], ids.values.to_numpy())
    return _build_csr_matrix(
        len(ids),
        targets,
        np.r_[slot, hub_slot[_find_indices(hub_src, hub)]],
        np.r_[weight, hub_weight],
    )


def _build_csr_matrix(
    n_rows: int, row: np.ndarray, col: np.ndarray, weight: np.ndarray
) -> dict:
    order = np.argsort(row, kind="stable")
    indptr = np.r_[0, np.cumsum(np.bincount(row, minlength=n_rows))]
    return {
        "start": indptr.astype(np.int32),
        "col": col[order].astype(np.int32),
        "weight": weight[order],
    }


def _flatten_fields(records: pa.ListScalar, *names: str) -> list[np.ndarray]:
    """Extract the named fields from a list of structs as NumPy arrays, flattening any list fields."""
    fields = (records.values.field(name) for name in names)
    return [
        (field.flatten() if pa.types.is_list(field.type) else field).to_numpy()
        for field in fields
    ]


def _parent_indices(records: pa.ListScalar, name: str) -> np.ndarray:
    """Return the parent record index for each element of the list field ``name``."""
    return records.values.field(name).value_parent_indices().to_numpy()


def _find_indices(values: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    order = np.argsort(distinct)
    return order[np.searchsorted(distinct[order], values)]
