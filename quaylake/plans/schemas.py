"""The columns and types of published tables, to which a publish job conforms what it writes."""

from __future__ import annotations

PUBLISHED = {
    "unit": "sourcesystem string, gkey bigint, id string, category string, freight_kind string, line_op bigint, "
            "visit_state string, goods_and_ctr_wt_kg bigint, requires_power bigint, create_time timestamp_ntz, "
            "created timestamp_ntz, changed timestamp_ntz, time_denorm_calc timestamp_ntz, remark string",
    "move_event": "sourcesystem string, mve_gkey bigint, move_kind string, ufv_gkey bigint, line_op bigint, "
                  "fm_pos_name string, to_pos_name string, che_fetch bigint, che_carry bigint, che_put bigint, "
                  "t_dispatch timestamp_ntz, t_fetch timestamp_ntz, t_put timestamp_ntz, processed bigint, pow string, "
                  "category string, freight_kind string",
    "che_session": "sourcesystem string, gkey bigint, che_operator bigint, che bigint, t_login timestamp_ntz, t_logout timestamp_ntz",
    "ecevent": "sourcesystem string, gkey bigint, ectimestamp timestamp_ntz, type bigint, che_id bigint, che_name string, "
               "operator_name string, sub_type bigint, type_description string, unit_id_name string, pow_name string, "
               "work_queue string, move_kind string",
    "ecuser": "sourcesystem string, gkey bigint, yard bigint, pkey bigint, name string, user_id string, audtdateadded timestamp_ntz",
    "roverdetails": "sourcesystem string, mjid bigint, chid string, status string, softwareversion string, "
                    "lastdetailtimestamp timestamp_ntz, sourcesystemtimestamp timestamp_ntz, lastplctimestamp timestamp_ntz, "
                    "vehicletypeid bigint",
    "vehicledetails": "sourcesystem string, chid string, mjid bigint, status string, softwareversion string, "
                      "lastdetailtimestamp timestamp_ntz, lastplctimestamp timestamp_ntz, vehicletypeid bigint",
    "vehicletype_history": "sourcesystem string, chid string, vehicletypeid bigint, status string, audtdateadded timestamp_ntz",
    "workorder": "sourcesystem string, workorderid bigint, operationalassetid bigint, worktypeid bigint, departmentid bigint, "
                 "workplan string, issuemessage string, closemessage string, workdone string, estimatedstartdate timestamp_ntz, "
                 "createtime timestamp_ntz, updatetime timestamp_ntz, rowstatusid tinyint, priority bigint",
    "operationalasset": "sourcesystem string, operationalassetid bigint, operationalassetname string, operationalassetgroup string, "
                        "operationalassetstatus string, locationid bigint, serialno string, purchasecost double, "
                        "installdate timestamp_ntz, createtime timestamp_ntz, updatetime timestamp_ntz, rowstatusid tinyint",
    "meter": "sourcesystem string, meterid bigint, metername string, operationalassetid bigint, sequence bigint, maximumusage double, "
             "averageusage double, createtime timestamp_ntz, updatetime timestamp_ntz, rowstatusid tinyint",
    "task": "sourcesystem string, taskid bigint, taskname string, tasktype string, taskactive string, operationalassetid bigint, "
            "meterid bigint, frequency bigint, frequencytype string, datelastdone timestamp_ntz, forecaststartdate timestamp_ntz, "
            "syncdatelastdoneutc timestamp_ntz, createtime timestamp_ntz, updatetime timestamp_ntz, rowstatusid tinyint",
    "department": "sourcesystem string, departmentid bigint, departmentname string, departmentdescription string, "
                  "departmenttype string, createtime timestamp_ntz, updatetime timestamp_ntz, rowstatusid tinyint",
    "location": "sourcesystem string, locationid bigint, locationname string, locationdescription string, gpslatitude double, "
                "gpslongitude double, locationtype string, createtime timestamp_ntz, updatetime timestamp_ntz, rowstatusid tinyint",
    "worktype": "sourcesystem string, worktypeid bigint, name string, description string, category string, iscompliance boolean, "
                "isshutdown boolean, createtime timestamp_ntz, updatetime timestamp_ntz, rowstatusid tinyint",
}
